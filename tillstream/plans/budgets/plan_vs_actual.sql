-- with: upload_plan_upsert, brand_stats
SELECT event_date, brand, planned_revenue, coalesce(total_revenue, 0) AS actual_revenue,
       CASE WHEN planned_revenue > 0 THEN actual_revenue / planned_revenue END AS attainment
FROM (SELECT plan_date AS event_date, brand, planned_revenue FROM upload_plan_upsert)
FULL JOIN (FROM brand_stats WHERE purchases > 0) USING (event_date, brand)
