WITH years AS (
    SELECT
        country, year, brand, product_group, sku,
        sum(sales_qty) AS sales_qty,
        coalesce(sum(sales_qty) FILTER (sales_type = 'PPC'), 0) AS ppc_qty,
        sum(revenue) AS revenue
    FROM sales_summary
    GROUP BY ALL
)
SELECT
    country, year, brand, product_group, (row_number() OVER best_first)::INTEGER AS place,
    sku, sales_qty, ppc_qty, revenue
FROM years
WINDOW best_first AS (PARTITION BY country, year, brand, product_group ORDER BY sales_qty DESC, sku)
QUALIFY place <= 5
