SELECT sku, brand, product_group
FROM product_map
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY map_order) = 1
