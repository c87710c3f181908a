-- with: clicks
WITH observed AS (
    SELECT product_id, timestamp, max(price) AS price FROM clicks
    WHERE product_id IS NOT NULL AND price > 0
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY timestamp)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY timestamp) AS run
    FROM observed
)
SELECT product_id, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY product_id ORDER BY min(timestamp)) AS valid_to,
       price, count(*) AS observations
FROM numbered
GROUP BY product_id, price, run
