SELECT entry_no,
       list_position::INT AS list_position,
       category_id,
       category_name,
       product.id AS product_id,
       product.name AS product_name, product.brand, product.price, product.url
FROM (
    SELECT *, unnest(products) AS product, generate_subscripts(products, 1) AS list_position
    FROM catalog_entries
)
WHERE product IS NOT NULL
