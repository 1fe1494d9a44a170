SELECT * FROM product_lookup WHERE brand IS NOT NULL AND product_group IS NOT NULL
