SELECT taken::DATE AS sample_date, metric, count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_after, min(taken) FILTER (kept) AS oldest_kept
FROM (
    SELECT metric,
           timezone('UTC', ts) AS taken,
           taken + INTERVAL 15 DAY >= TIMESTAMP '2026-05-08 12:00:00' AS kept
    FROM metric_samples
)
GROUP BY ALL
