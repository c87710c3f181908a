-- The funnel mart's increments summed per hour.
SELECT timezone('UTC', event_hour) AS event_hour,
       sum(page_views)::BIGINT AS page_views, sum(product_views)::BIGINT AS product_views,
       sum(add_to_cart)::BIGINT AS add_to_cart, sum(checkouts)::BIGINT AS checkouts
FROM funnel_increments
GROUP BY 1
