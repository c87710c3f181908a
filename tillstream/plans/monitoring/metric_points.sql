-- The greatest finite value of each series at each of its times.
SELECT metric,
       array_to_string(list_transform(list_sort(map_entries(labels)),
                                      lambda e: e.key || '=' || e.value), ',') AS series,
       timezone('UTC', ts) AS ts, any_value(labels) AS labels, max(value) AS value
FROM metric_samples
WHERE isfinite(value)
GROUP BY 1, 2, 3
