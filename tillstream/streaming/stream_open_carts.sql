-- with: clicks
SELECT user_id, product_id, timestamp AS added_at, max(price) AS price
FROM clicks added
WHERE event_type = 'add_to_cart' AND user_id <> '' AND product_id IS NOT NULL
  AND NOT EXISTS (
      FROM clicks other
      WHERE other.user_id = added.user_id AND other.product_id = added.product_id
        AND (other.event_type = 'add_to_cart' AND other.timestamp > added.timestamp
             OR other.event_type IN ('remove_from_cart', 'checkout')
               AND other.timestamp >= added.timestamp))
GROUP BY ALL
