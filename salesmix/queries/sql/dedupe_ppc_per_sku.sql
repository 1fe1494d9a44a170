SELECT DISTINCT sku, marketplace, date, ppc_orders
FROM dedupe_ppc_exports
JOIN listing_skus USING (asin)
