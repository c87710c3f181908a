-- with: clicks
SELECT coalesce(sold_in, '(all)') AS event_month, coalesce(category, '(all)') AS category_id,
       coalesce(sold_on, '(all)') AS device, count(*) AS purchases, sum(paid) AS revenue,
       count(DISTINCT nullif(user_id, '')) AS buyers
FROM (
    SELECT strftime(timestamp, '%Y-%m') AS sold_in, coalesce(category_id, '(none)') AS category,
           device AS sold_on, paid, user_id
    FROM clicks
    WHERE event_type = 'checkout'
)
GROUP BY CUBE (sold_in, category, sold_on)
HAVING count(*) > 0
