-- with: denormalise_products
SELECT timestamp::DATE AS event_date, count(*) AS raw_rows, count(*) AS summary_events,
       count(category_id) FILTER (bought) AS category_purchases,
       coalesce(sum(price) FILTER (bought AND category_id IS NOT NULL), 0) AS category_revenue,
       count(brand) FILTER (bought) AS brand_purchases,
       coalesce(sum(price) FILTER (bought AND brand IS NOT NULL), 0) AS brand_revenue,
       count(*) FILTER (lower(event_type) IN ('page_view', 'product_view', 'add_to_cart',
                                              'checkout')) AS funnel_events
FROM (SELECT *, lower(event_type) = 'checkout' AS bought FROM denormalise_products)
GROUP BY ALL
