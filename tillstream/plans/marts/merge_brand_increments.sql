SELECT * FROM (
    SELECT event_date, brand,
           sum(views_count)::BIGINT AS views_count, sum(cart_adds)::BIGINT AS cart_adds,
           sum(purchases)::BIGINT AS purchases, sum(total_revenue) AS total_revenue
    FROM brand_increments
    GROUP BY ALL
)
WHERE views_count <> 0 OR cart_adds <> 0 OR purchases <> 0 OR total_revenue <> 0
