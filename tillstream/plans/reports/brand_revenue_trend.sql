-- with: brand_stats
SELECT *, CASE WHEN previous_7d >= 0.01 THEN revenue_7d / previous_7d END AS week_ratio
FROM (
    SELECT today.event_date, brand, today.total_revenue AS revenue,
           sum(if(today.event_date - past.event_date < 7, past.total_revenue, 0)) AS revenue_7d,
           sum(if(today.event_date - past.event_date >= 7, past.total_revenue, 0)) AS previous_7d
    FROM brand_stats today JOIN brand_stats past USING (brand)
    WHERE today.event_date - past.event_date BETWEEN 0 AND 13
    GROUP BY 1, 2, 3
)
