SELECT sku, marketplace, month_start, asin, out_of_stock_days
FROM min_stockout_per_asin
JOIN listing_skus USING (asin)
QUALIFY row_number() OVER (PARTITION BY sku, marketplace, month_start ORDER BY asin) = 1
