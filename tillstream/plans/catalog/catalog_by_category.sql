SELECT category_id, category_name, coalesce(len(products), 0) AS product_count,
       coalesce(list_aggregate(list_transform(products, lambda p: p.id), 'string_agg', ','), '')
           AS product_ids
FROM catalog_entries
WHERE category_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY entry_no DESC) = 1
