-- with: clicks
SELECT event_date,
       event_type,
       device,
       count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users
FROM clicks
GROUP BY ALL
