-- with: clicks
SELECT strftime(timestamp, '%Y%m%d')::INT AS day_key, event_type, count(*) AS row_count,
       min(user_id) AS first_user, max(user_id) AS last_user,
       min(timestamp) AS first_event, max(timestamp) AS last_event
FROM clicks
GROUP BY ALL
