-- with: funnel_hours
SELECT *,
       product_views / nullif(page_views, 0) AS view_rate,
       add_to_cart / nullif(product_views, 0) AS cart_rate,
       checkouts / nullif(add_to_cart, 0) AS checkout_rate,
       checkouts / nullif(page_views, 0) AS overall_rate
FROM (
    SELECT event_hour::DATE AS event_date,
           sum(page_views)::BIGINT AS page_views, sum(product_views)::BIGINT AS product_views,
           sum(add_to_cart)::BIGINT AS add_to_cart, sum(checkouts)::BIGINT AS checkouts
    FROM funnel_hours
    GROUP BY ALL
)
