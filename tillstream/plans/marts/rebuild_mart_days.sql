-- with: category_stats
SELECT event_date, category_id, max(category_name) AS category_name,
       sum(views_count)::BIGINT AS views_count, sum(cart_adds)::BIGINT AS cart_adds,
       sum(purchases)::BIGINT AS purchases, sum(total_revenue) AS total_revenue,
       false AS rebuilt
FROM category_increments
WHERE event_date NOT BETWEEN DATE '2026-02-08' AND DATE '2026-02-14'
GROUP BY ALL
UNION ALL
SELECT *, true FROM category_stats WHERE event_date BETWEEN DATE '2026-02-08' AND DATE '2026-02-14'
