-- with: counter_rates
SELECT series, ts, component_id, rate
FROM counter_rates WHERE metric = 'vector_component_received_events_total'
