SELECT
    sku, year(month_start)::INTEGER AS year, monthname(month_start) AS month,
    normal_price, liquidation_limit
FROM default_limit_months
