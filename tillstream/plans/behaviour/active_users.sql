-- with: clicks
WITH user_days AS (
    SELECT user_id,
           event_date AS day,
           event_date = min(event_date) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT DISTINCT user_id, event_date FROM clicks WHERE user_id <> '')
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date
    FROM user_days
)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d,
       count(*) FILTER (day = event_date AND is_first) AS new_users
FROM calendar LEFT JOIN user_days ON day BETWEEN event_date - 29 AND event_date
GROUP BY ALL
