-- with: counter_steps
SELECT *, received - sent AS lost
FROM (
    SELECT date_trunc('hour', ts) AS sample_hour, coalesce(component_id, '') AS component_id,
           sum(if(metric LIKE '%received%', step, 0)) AS received,
           sum(if(metric LIKE '%sent%', step, 0)) AS sent,
           sum(if(metric LIKE '%errors%', step, 0)) AS errors
    FROM counter_steps
    WHERE metric IN ('vector_component_received_events_total', 'vector_component_sent_events_total',
                     'vector_component_errors_total')
    GROUP BY 1, 2
)
