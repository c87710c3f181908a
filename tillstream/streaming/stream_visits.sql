-- with: actions
WITH marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                       > INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT event_id, user_id, timestamp, event_type FROM actions WHERE user_id <> '')
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit_no
    FROM marked
)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'checkout') AS purchases
FROM numbered
GROUP BY user_id, visit_no
