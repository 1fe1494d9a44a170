WITH stacked AS (
    SELECT 'Promotions' AS sales_type, * FROM promotion_history
    UNION ALL BY NAME
    SELECT 'Shopify' AS sales_type, * FROM shopify_history
    UNION ALL BY NAME
    SELECT 'Wholesale' AS sales_type, * FROM wholesale_history
),
cells AS (
    SELECT
        sales_type, sku, marketplace, sale_month,
        TRY_CAST(regexp_extract(
            trim(COLUMNS(['sale_year', 'sale_day', 'qty', 'unit_price']), ' '),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE)
    FROM stacked
)
SELECT
    sales_type, sku, marketplace,
    CASE WHEN trunc(sale_year) BETWEEN 1 AND 9999
        THEN try(make_date(trunc(sale_year)::INTEGER, m.number, trunc(sale_day)::INTEGER))
    END AS date,
    CASE WHEN isfinite(qty) THEN trunc(qty) END AS qty,
    CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price
FROM cells
LEFT JOIN month_names AS m ON m.name = lower(trim(sale_month, ' '))
