-- with: clicks
WITH seen AS (
    SELECT date_trunc('hour', timestamp) AS event_hour, count(*) AS counted FROM clicks GROUP BY ALL
), hours AS (
    SELECT event_hour, coalesce(counted, 0) AS events
    FROM (
        SELECT unnest(generate_series(min(event_hour), max(event_hour), INTERVAL 1 HOUR))
                   AS event_hour
        FROM seen
    )
    LEFT JOIN seen USING (event_hour)
)
SELECT here.event_hour, here.events, median(past.events)::BIGINT AS baseline,
       CASE WHEN here.events > 3 * baseline THEN 'spike' WHEN 3 * here.events < baseline THEN 'dip'
            ELSE 'normal' END AS status
FROM hours here, range(1, 8) steps (back), hours past
WHERE past.event_hour = here.event_hour - to_days(back::INT)
GROUP BY 1, 2
HAVING count(*) = 7
