WITH halves AS (
    SELECT 'PPC' AS sales_type, *, coalesce(ppc_orders, 0) AS qty FROM allocate_ppc
    UNION ALL
    SELECT 'Organic', *, coalesce(organic_orders, product_sum) FROM allocate_ppc
)
SELECT
    sales_type, sku, marketplace, month_start, ppc_orders IS NOT NULL AS has_ppc_total,
    qty, avg_sale_price, qty * avg_sale_price AS revenue
FROM halves
