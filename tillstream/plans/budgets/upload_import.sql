-- with: upload_records
SELECT upload_id, try_cast(fields[1] AS DATE) AS plan_date, fields[2] AS brand,
       try_cast(fields[3] AS DOUBLE) AS planned_revenue, nullif(fields[4], '') AS note
FROM upload_records
WHERE reason IS NULL
