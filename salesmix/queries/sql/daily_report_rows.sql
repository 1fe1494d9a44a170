SELECT
    kind, brand, d.marketplace AS country,
    CASE kind WHEN 'Non-Amazon' THEN kind ELSE 'Amazon' END AS sales_channel,
    product_group, d.sku,
    CASE kind WHEN 'Liquidation' THEN kind ELSE '' END AS sales_type,
    strftime(d.date, '%m/%d/%Y') AS date,
    year(d.date)::INTEGER AS year, monthname(d.date) AS month, day(d.date)::INTEGER AS day,
    qty, coalesce(out_of_stock_days, 0) AS out_of_stock_days,
    unit_price, qty * unit_price AS revenue
FROM daily_sales AS d
LEFT JOIN product_lookup AS p ON p.sku = d.sku
LEFT JOIN stockout_per_sku AS s
    ON s.sku = d.sku AND s.marketplace = d.marketplace
    AND s.month_start = date_trunc('month', d.date)
