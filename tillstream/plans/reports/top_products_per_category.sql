-- with: clicks
SELECT month_key, category_id,
       (row_number() OVER (PARTITION BY month_key, category_id
                           ORDER BY purchases DESC, views_count DESC, product_id))::INT AS place,
       product_id, views_count, cart_adds, purchases, total_revenue
FROM (
    SELECT month_key, category_id, product_id,
           count(*) FILTER (event_type = 'product_view') AS views_count,
           count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
           count(*) FILTER (event_type = 'checkout') AS purchases,
           sum(paid) AS total_revenue
    FROM clicks
    WHERE category_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
