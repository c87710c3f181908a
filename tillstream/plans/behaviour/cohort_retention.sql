-- with: clicks
WITH dated AS (
    SELECT *,
           date_trunc('week', timestamp)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM clicks
    WHERE user_id <> ''
)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INT AS week_no,
       cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'checkout') AS buyers,
       active_users / cohort_size AS retention
FROM dated JOIN (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size
    FROM dated
    GROUP BY 1
) USING (cohort_week)
GROUP BY 1, 2, 3
