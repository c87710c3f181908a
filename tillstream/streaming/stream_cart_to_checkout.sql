-- with: actions
SELECT DISTINCT added.event_id AS cart_event_id,
       bought.event_id AS checkout_event_id,
       user_id,
       product_id,
       (epoch_us(bought.timestamp) - epoch_us(added.timestamp)) / 1e6 AS seconds
FROM actions added JOIN actions bought USING (user_id, product_id)
WHERE added.event_type = 'add_to_cart' AND bought.event_type = 'checkout' AND user_id <> ''
  AND bought.timestamp BETWEEN added.timestamp AND added.timestamp + INTERVAL 1 HOUR
