-- with: last_listings
SELECT product_id,
       CASE WHEN listings IS NULL THEN 'not_listed' WHEN count(event_id) = 0 THEN 'never_seen'
            ELSE 'seen' END AS status,
       coalesce(listings, 0) AS listings, count(event_id) AS events,
       count(event_id) FILTER (listings > 0 AND e.brand IS DISTINCT FROM l.brand) AS other_brand,
       count(event_id) FILTER (listings > 0 AND e.category_id IS DISTINCT FROM l.category_id)
           AS other_category,
       count(event_id) FILTER (listings > 0 AND e.price IS DISTINCT FROM l.price) AS other_price
FROM raw_events e FULL JOIN last_listings l USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, l.listings
