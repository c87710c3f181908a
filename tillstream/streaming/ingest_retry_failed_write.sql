-- with: topic_events
SELECT date_trunc('hour', timestamp) AS event_hour, count(*) AS raw_rows,
       count(*) FILTER (event_type = 'checkout') AS raw_checkouts,
       count(*) FILTER (event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout'))
           AS mart_events,
       count(*) FILTER (event_type = 'checkout') AS mart_checkouts
FROM topic_events
GROUP BY ALL
