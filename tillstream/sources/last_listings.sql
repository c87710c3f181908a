-- with: catalog_flatten
-- Each product id's last listing, and how often it is listed.
SELECT *, count(*) OVER (PARTITION BY product_id) AS listings
FROM catalog_flatten
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY entry_no DESC, list_position DESC) = 1
