-- with: live_values
SELECT ts, count(*) AS series_count, sum(value) AS total_lag, max(value) AS max_lag
FROM live_values
WHERE metric = 'vector_kafka_consumer_lag'
GROUP BY ALL
