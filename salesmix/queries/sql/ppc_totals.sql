SELECT
    marketplace, year(month_start)::INTEGER AS year, monthname(month_start) AS month,
    brand, product_group, ppc_total AS ppc_orders
FROM group_ppc_totals
