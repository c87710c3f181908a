-- with: actions, last_listings
SELECT event_id,
       event_type,
       timestamp,
       user_id,
       a.product_id,
       product_name,
       category_id,
       category_name,
       brand,
       price::DOUBLE AS price,
       if(l.product_id IS NULL, a.url, l.url) AS url,
       l.product_id IS NOT NULL AS matched
FROM actions a
LEFT JOIN last_listings l
       ON l.product_id = if(
           event_type IN ('product_view', 'add_to_cart', 'add_to_wishlist', 'remove_from_cart',
                          'checkout'),
           a.product_id, NULL)
