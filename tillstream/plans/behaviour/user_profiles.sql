-- with: clicks
SELECT user_id,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       count(DISTINCT event_date) AS active_days,
       count(*) AS events,
       count(*) FILTER (event_type = 'checkout') AS purchases,
       sum(paid) AS revenue,
       max(timestamp) FILTER (event_type = 'checkout') AS last_purchase,
       first(category_id ORDER BY in_category DESC, category_id) AS top_category,
       first(device ORDER BY on_device DESC, device) AS top_device
FROM (
    SELECT *, count(category_id) OVER (PARTITION BY user_id, category_id) AS in_category,
           count(*) OVER (PARTITION BY user_id, device) AS on_device
    FROM clicks
    WHERE user_id <> ''
)
GROUP BY 1
