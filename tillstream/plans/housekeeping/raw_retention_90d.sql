-- with: clicks
SELECT strftime(timestamp, '%Y%m%d')::INT AS day_key, count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_after, min(timestamp) FILTER (kept) AS oldest_kept
FROM (
    SELECT *,
           date_trunc('second', timestamp) + INTERVAL 90 DAY > TIMESTAMP '2026-05-08 12:00:00'
               AS kept
    FROM clicks
)
GROUP BY ALL
