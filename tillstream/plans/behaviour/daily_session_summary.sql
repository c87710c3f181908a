-- with: clicks
SELECT event_date, count(*) AS sessions, count(*) FILTER (bought) AS buying_sessions,
       buying_sessions / sessions AS conversion_rate,
       avg(events) AS avg_events,
       avg(seconds) AS avg_seconds
FROM (
    SELECT event_date, count(*) AS events, bool_or(event_type = 'checkout') AS bought,
           (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS seconds
    FROM clicks
    WHERE session_id <> ''
    GROUP BY event_date, user_id, session_id
)
GROUP BY 1
