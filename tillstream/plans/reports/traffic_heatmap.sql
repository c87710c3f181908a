-- with: clicks
WITH days AS (
    SELECT isodow(day) AS day_of_week, count(*) AS days
    FROM (
        SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS day
        FROM clicks
    )
    GROUP BY ALL
), hours AS (
    SELECT isodow(event_date) AS day_of_week,
           hour(timestamp) AS hour_of_day,
           event_date,
           count(*) AS seen,
           count(*) FILTER (event_type = 'checkout') AS bought
    FROM clicks
    GROUP BY ALL
)
SELECT day_of_week::INT AS day_of_week,
       hour_of_day::INT AS hour_of_day,
       coalesce(sum(seen), 0)::BIGINT AS events,
       coalesce(sum(bought), 0)::BIGINT AS checkouts, events / any_value(days) AS avg_events,
       coalesce(max(seen), 0) AS peak_events
FROM (FROM range(1, 8) weekdays (day_of_week), range(24) day_hours (hour_of_day))
LEFT JOIN hours USING (day_of_week, hour_of_day)
LEFT JOIN days USING (day_of_week)
GROUP BY 1, 2
