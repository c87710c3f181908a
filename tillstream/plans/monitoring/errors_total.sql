-- with: live_values
SELECT ts, count(*) AS series_count, sum(value) AS total_errors
FROM live_values
WHERE metric = 'vector_component_errors_total'
GROUP BY ALL
