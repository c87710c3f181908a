-- with: clicks
WITH marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                       > INTERVAL 30 MINUTE, true) AS starts
    FROM clicks
    WHERE user_id <> ''
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY user_id ORDER BY timestamp))::BIGINT AS visit_no
    FROM marked
)
SELECT user_id,
       visit_no,
       min(timestamp) AS started_at,
       max(timestamp) AS ended_at,
       count(*) AS events,
       count(*) FILTER (event_type = 'checkout') AS purchases, sum(paid) AS revenue
FROM numbered
GROUP BY ALL
