-- with: counter_steps, live_values
SELECT if(metric LIKE '%received%', 'received', 'sent') AS panel, series,
       sum(step) / ((epoch_us(max(ts)) - epoch_us(min(previous_ts))) / 1e6) AS value
FROM counter_steps
WHERE metric IN ('vector_component_received_events_total', 'vector_component_sent_events_total')
  AND previous_ts >= TIMESTAMP '2026-05-08 11:59:00' AND ts <= TIMESTAMP '2026-05-08 12:00:00'
GROUP BY ALL
UNION ALL
SELECT 'errors', '', sum(value) FROM live_values
WHERE metric = 'vector_component_errors_total' AND ts = TIMESTAMP '2026-05-08 12:00:00'
UNION ALL
SELECT 'lag', '', sum(value) FROM live_values
WHERE metric = 'vector_kafka_consumer_lag' AND ts = TIMESTAMP '2026-05-08 12:00:00'
