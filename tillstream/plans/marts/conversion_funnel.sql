-- with: clicks
SELECT date_trunc('hour', timestamp) AS event_hour,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'product_view') AS product_views,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (event_type = 'checkout') AS checkouts
FROM clicks
GROUP BY ALL
