SELECT
    f.sales_type, f.sku, f.country, f.month_start, f.sales_qty,
    coalesce(m.sales_qty, 0) AS previous_month_qty,
    coalesce(y.sales_qty, 0) AS previous_year_qty,
    CASE WHEN m.sales_qty > 0 THEN (f.sales_qty - m.sales_qty) / m.sales_qty END AS month_growth,
    CASE WHEN y.sales_qty > 0 THEN (f.sales_qty - y.sales_qty) / y.sales_qty END AS year_growth
FROM monthly_facts AS f
LEFT JOIN monthly_facts AS m
    ON m.sales_type = f.sales_type AND m.sku = f.sku AND m.country = f.country
    AND m.month_start = f.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly_facts AS y
    ON y.sales_type = f.sales_type AND y.sku = f.sku AND y.country = f.country
    AND y.month_start = f.month_start - INTERVAL 12 MONTH
