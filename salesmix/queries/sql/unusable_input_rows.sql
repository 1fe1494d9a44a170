WITH checks (table_name, no_key, no_period, no_number) AS (
    SELECT 'ppc_lines', marketplace IS NULL OR asin IS NULL, date IS NULL, ppc_orders IS NULL
    FROM dated_ppc_lines
    UNION ALL
    SELECT
        'stockout_lines', marketplace IS NULL OR asin IS NULL, month_start IS NULL,
        out_of_stock_days IS NULL
    FROM dated_stockout_lines
    UNION ALL
    SELECT
        'liquidation_limits', sku IS NULL, month_start IS NULL,
        normal_price IS NULL OR liquidation_limit IS NULL
    FROM typed_limits
    UNION ALL
    SELECT
        rtrim(lower(sales_type), 's') || '_history', sku IS NULL OR marketplace IS NULL,
        date IS NULL, qty IS NULL OR unit_price IS NULL
    FROM type_history
)
SELECT
    table_name,
    CASE
        WHEN no_key THEN 'missing_key'
        WHEN no_period THEN 'bad_period'
        WHEN no_number THEN 'bad_number'
        ELSE 'ok'
    END AS status,
    count(*) AS row_count
FROM checks
GROUP BY ALL
