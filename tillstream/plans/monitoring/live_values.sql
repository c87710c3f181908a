-- with: metric_points
-- Each series' latest value of the past five minutes, at every multiple of 15 seconds.
SELECT metric, series, tick AS ts, arg_max(value, sampled_at) AS value
FROM (
    SELECT metric,
           series,
           value,
           ts AS sampled_at,
           time_bucket(INTERVAL 15 SECOND, ts) + to_seconds(15 * ahead) AS tick
    FROM metric_points, range(22) steps (ahead)
)
WHERE sampled_at BETWEEN tick - INTERVAL 5 MINUTE AND tick
GROUP BY 1, 2, 3
