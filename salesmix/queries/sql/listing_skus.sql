SELECT DISTINCT asin, sku FROM asin_map WHERE asin IS NOT NULL AND sku IS NOT NULL
