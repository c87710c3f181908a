-- with: clicks
WITH baskets AS (
    SELECT DISTINCT user_id, event_date, product_id FROM clicks
    WHERE event_type = 'product_view' AND user_id <> '' AND product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS together
    FROM baskets a JOIN baskets b USING (user_id, event_date)
    WHERE a.product_id <> b.product_id
    GROUP BY 1, 2
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id))::INT
           AS place,
       partner_id, together, together / holding AS confidence
FROM pairs JOIN (SELECT product_id, count(*) AS holding FROM baskets GROUP BY 1) USING (product_id)
QUALIFY place <= 10
