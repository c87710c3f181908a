-- with: clicks
SELECT event_date, coalesce(category_id, '(none)') AS category_id, count(*) AS cart_adds,
       count(*) FILTER (outcome = 'checkout') AS bought,
       count(*) FILTER (outcome = 'remove_from_cart') AS removed,
       count(*) FILTER (outcome IS NULL) AS abandoned,
       sum(if(outcome IS NULL, coalesce(price, 0), 0)) AS abandoned_value
FROM (
    SELECT *, (
        SELECT later.event_type FROM clicks later
        WHERE later.user_id = added.user_id AND later.product_id = added.product_id
          AND later.event_type IN ('checkout', 'remove_from_cart')
          AND later.timestamp BETWEEN added.timestamp AND added.timestamp + INTERVAL 24 HOUR
        ORDER BY later.timestamp, later.event_type LIMIT 1) AS outcome
    FROM clicks added
    WHERE event_type = 'add_to_cart' AND user_id <> '' AND product_id IS NOT NULL
)
GROUP BY 1, 2
