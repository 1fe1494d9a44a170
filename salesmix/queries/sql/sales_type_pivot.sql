SELECT
    sku, country, month_start, brand, product_group,
    coalesce(sum(sales_qty) FILTER (sales_type = 'Liquidations'), 0) AS liquidations_qty,
    coalesce(sum(sales_qty) FILTER (sales_type = 'Promotions'), 0) AS promotions_qty,
    coalesce(sum(sales_qty) FILTER (sales_type = 'Non-Amazon'), 0) AS non_amazon_qty,
    coalesce(sum(sales_qty) FILTER (sales_type = 'PPC'), 0) AS ppc_qty,
    coalesce(sum(sales_qty) FILTER (sales_type = 'Organic'), 0) AS organic_qty,
    coalesce(sum(sales_qty) FILTER (sales_type = 'Shopify'), 0) AS shopify_qty,
    coalesce(sum(sales_qty) FILTER (sales_type = 'Wholesale'), 0) AS wholesale_qty,
    sum(sales_qty) AS total_qty,
    sum(revenue) AS total_revenue,
    any_value(out_of_stock_days) AS out_of_stock_days
FROM monthly_facts
GROUP BY ALL
