-- with: clicks
SELECT * EXCLUDE (event_date, month_key, paid, processed_at),
       min(processed_at) AS processed_at,
       count(*) AS copies
FROM clicks
WHERE event_id <> ''
GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (event_date, month_key, paid), 1 FROM clicks WHERE event_id = ''
