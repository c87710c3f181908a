-- with: upload_import
SELECT plan_date, brand, sum(planned_revenue) AS planned_revenue, upload_id,
       count(*) OVER (PARTITION BY plan_date, brand) AS uploads
FROM upload_import JOIN upload_files USING (upload_id)
GROUP BY plan_date, brand, upload_id, uploaded_at
QUALIFY row_number() OVER (
    PARTITION BY plan_date, brand ORDER BY uploaded_at DESC, upload_id DESC) = 1
