SELECT job,
       instance,
       lag(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS gap_start,
       ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT DISTINCT coalesce(labels['job'], '') AS job,
           coalesce(labels['instance'], '') AS instance,
           timezone('UTC', ts) AS ts
    FROM metric_samples
)
QUALIFY gap_seconds > 60
