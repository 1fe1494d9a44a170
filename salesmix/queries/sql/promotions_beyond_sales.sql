SELECT
    sku, marketplace, date,
    if(net_qty IS NULL, 'no_sales', 'exceeds_sales') AS problem,
    p.promotion_qty,
    coalesce(amazon_qty - liquidation_qty, 0) AS available_qty,
    p.promotion_qty - available_qty AS excess_qty
FROM promotion_days AS p
LEFT JOIN daily_net_sales USING (sku, marketplace, date)
WHERE p.promotion_qty > 0 AND (net_qty IS NULL OR net_qty < 0)
