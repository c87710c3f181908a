-- with: topic_events
SELECT event_date, count(*) AS raw_rows, count(*) AS summary_events,
       count(category_id) FILTER (event_type = 'checkout') AS category_purchases,
       sum(if(category_id IS NULL, 0, paid)) AS category_revenue,
       count(brand) FILTER (event_type = 'checkout') AS brand_purchases,
       sum(if(brand IS NULL, 0, paid)) AS brand_revenue,
       count(*) FILTER (event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout'))
           AS funnel_events
FROM topic_events
GROUP BY ALL
