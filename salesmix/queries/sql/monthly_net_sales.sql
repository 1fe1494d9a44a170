SELECT
    sku, marketplace, date_trunc('month', date)::DATE AS month_start, brand, product_group,
    sum(net_qty) AS net_qty, avg(unit_price) AS avg_sale_price
FROM daily_net_sales
JOIN complete_products USING (sku)
GROUP BY ALL
