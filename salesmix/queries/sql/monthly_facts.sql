WITH all_types AS (
    SELECT sales_type, sku, marketplace, month_start, sales_qty AS qty, avg_sale_price AS price
    FROM summarize_sales_types
    UNION ALL
    SELECT 'PPC', sku, marketplace, month_start, ppc_orders, avg_sale_price
    FROM allocate_ppc
    UNION ALL
    SELECT 'Organic', sku, marketplace, month_start, organic_orders, avg_sale_price
    FROM allocate_ppc
)
SELECT
    sales_type, sku, marketplace AS country, month_start, brand, product_group,
    coalesce(qty, 0) AS sales_qty,
    coalesce(out_of_stock_days, 0) AS out_of_stock_days,
    coalesce(price, 0) AS avg_sale_price,
    coalesce(qty, 0) * coalesce(price, 0) AS revenue
FROM all_types
JOIN complete_products USING (sku)
LEFT JOIN stockout_per_sku USING (sku, marketplace, month_start)
