SELECT
    brand, country,
    CASE WHEN sales_type IN ('Shopify', 'Wholesale') THEN 'Non-Amazon' ELSE 'Amazon' END
        AS sales_channel,
    product_group, sku, sales_type, strftime(month_start, '%m/%d/%Y') AS date,
    year(month_start)::INTEGER AS year, monthname(month_start) AS month,
    sales_qty, out_of_stock_days, avg_sale_price, revenue
FROM monthly_facts
