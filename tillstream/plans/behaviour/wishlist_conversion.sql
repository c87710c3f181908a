-- with: clicks
WITH wished AS (
    SELECT user_id, product_id, min(timestamp) AS wished_at FROM clicks
    WHERE event_type = 'add_to_wishlist' AND user_id <> '' AND product_id IS NOT NULL
    GROUP BY ALL
), waited AS (
    SELECT product_id, (
        SELECT epoch_us(min(timestamp)) FROM clicks c
        WHERE c.user_id = w.user_id AND c.product_id = w.product_id AND event_type = 'checkout'
          AND timestamp > wished_at) - epoch_us(wished_at) AS wait
    FROM wished w
)
SELECT product_id,
       count(*) AS wishes,
       count(wait) AS fulfilled,
       count(wait) / count(*) AS conversion_rate,
       median(wait) / 1e6 AS median_seconds
FROM waited
GROUP BY ALL
