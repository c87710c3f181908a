-- with: brand_stats
SELECT event_date, brand,
       sum(views_count)::BIGINT AS views_count, sum(cart_adds)::BIGINT AS cart_adds,
       sum(purchases)::BIGINT AS purchases, sum(total_revenue) AS total_revenue,
       if(count(DISTINCT source) = 2, 'both', min(source)) AS origin
FROM (
    SELECT *, 'stored' AS source FROM brand_increments
    UNION ALL BY NAME
    SELECT *, 'new' AS source FROM brand_stats
)
GROUP BY ALL
