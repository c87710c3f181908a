-- with: clicks
SELECT event_date, device, count(*) AS events, count(DISTINCT nullif(user_id, '')) AS users,
       count(*) FILTER (event_type = 'checkout') AS purchases, sum(paid) AS revenue
FROM clicks
WHERE event_date BETWEEN DATE '2026-02-15' AND DATE '2026-04-15' AND device IN ('mobile', 'tablet')
  AND brand IS DISTINCT FROM 'x'' OR ''1''=''1'
GROUP BY ALL
