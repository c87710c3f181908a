-- with: clicks
WITH crawlers AS (
    SELECT user_id FROM clicks WHERE user_id <> ''
    GROUP BY user_id, date_trunc('minute', timestamp)
    HAVING count(DISTINCT timestamp) >= 20
)
SELECT event_date, count(*) FILTER (NOT stays) AS erased_rows,
       count(*) FILTER (stays) AS raw_rows,
       count(*) FILTER (stays) AS summary_events,
       count(DISTINCT user_id) FILTER (stays) AS unique_users,
       sum(if(stays AND category_id IS NOT NULL, paid, 0)) AS category_revenue,
       sum(if(stays AND brand IS NOT NULL, paid, 0)) AS brand_revenue,
       count(*) FILTER (
           stays AND event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout')
       ) AS funnel_events
FROM (SELECT *, user_id NOT IN (FROM crawlers) AS stays FROM clicks)
GROUP BY event_date
