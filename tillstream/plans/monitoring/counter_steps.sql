-- with: metric_points
-- Each point with the time of the one before it and what the counter gained since.
SELECT *, labels['component_id'] AS component_id, lag(ts) OVER w AS previous_ts,
       if(value < lag(value) OVER w, value, coalesce(value - lag(value) OVER w, 0)) AS step
FROM metric_points
WINDOW w AS (PARTITION BY metric, series ORDER BY ts)
