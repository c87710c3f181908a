-- with: clicks
SELECT event_date,
       user_id,
       count(*) AS events,
       (sum(count(*)) OVER (PARTITION BY event_date))::BIGINT AS day_events
FROM clicks
GROUP BY 1, 2
QUALIFY events * 100 >= day_events
