-- with: clicks
SELECT month_key,
       count(*) FILTER (kept) AS raw_rows,
       sum(if(kept AND brand IS NOT NULL, paid, 0)) AS raw_revenue,
       count(*) AS mart_events, sum(if(brand IS NOT NULL, paid, 0)) AS mart_revenue
FROM (
    SELECT *,
           date_trunc('second', timestamp) + INTERVAL 90 DAY > TIMESTAMP '2026-05-08 12:00:00'
               AS kept
    FROM clicks
)
GROUP BY ALL
