-- with: metric_points
WITH marked AS (
    SELECT *,
           coalesce(lag(value) OVER w <= 1000 OR ts - lag(ts) OVER w > INTERVAL 5 MINUTE, true)
               AS starts
    FROM metric_points
    WHERE metric = 'vector_kafka_consumer_lag'
    WINDOW w AS (PARTITION BY series ORDER BY ts)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY series ORDER BY ts) AS episode
    FROM marked WHERE value > 1000
)
SELECT series,
       min(ts) AS started_at,
       max(ts) AS ended_at,
       count(*) AS samples,
       max(value) AS peak_lag
FROM numbered
GROUP BY series, episode
HAVING max(ts) - min(ts) >= INTERVAL 60 SECOND
