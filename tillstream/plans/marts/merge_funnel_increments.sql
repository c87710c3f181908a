-- with: funnel_hours
SELECT * FROM funnel_hours WHERE page_views + product_views + add_to_cart + checkouts > 0
