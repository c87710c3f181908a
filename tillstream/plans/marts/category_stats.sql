-- with: clicks
SELECT event_date, category_id, coalesce(max(category_name), '') AS category_name,
       count(*) FILTER (event_type = 'product_view') AS views_count,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'checkout') AS purchases,
       sum(paid) AS total_revenue
FROM clicks
WHERE category_id IS NOT NULL
GROUP BY ALL
