-- with: actions
SELECT date_trunc('minute', timestamp) - to_minutes(back) AS window_start, event_type,
       count(*) AS events, count(*) / 300 AS per_second
FROM actions, range(5) steps (back)
GROUP BY ALL
