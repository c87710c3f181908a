-- with: clicks
WITH touches AS (
    SELECT user_id, timestamp, lower(regexp_extract(referrer, '://([^/?#]*)', 1)) AS site
    FROM clicks
    WHERE user_id <> '' AND (referrer LIKE 'http://%' OR referrer LIKE 'https://%')
)
SELECT month_key, source, count(*) AS purchases, sum(paid) AS revenue
FROM (
    SELECT *, coalesce((
        SELECT site FROM touches t
        WHERE t.user_id = c.user_id
          AND t.timestamp BETWEEN c.timestamp - INTERVAL 7 DAY AND c.timestamp
        ORDER BY t.timestamp DESC, site LIMIT 1), 'direct') AS source
    FROM clicks c
    WHERE event_type = 'checkout'
)
GROUP BY ALL
