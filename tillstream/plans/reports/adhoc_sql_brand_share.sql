-- with: clicks
SELECT month_key, brand, count(*) AS purchases, sum(paid) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY month_key) AS purchase_share,
       count(DISTINCT nullif(user_id, '')) AS buyers
FROM clicks
WHERE event_type = 'checkout' AND brand IS NOT NULL
GROUP BY 1, 2
