-- with: clicks
SELECT event_date, brand,
       count(*) FILTER (event_type = 'product_view') AS views_count,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'checkout') AS purchases,
       sum(paid) AS total_revenue
FROM clicks
WHERE brand IS NOT NULL
GROUP BY ALL
