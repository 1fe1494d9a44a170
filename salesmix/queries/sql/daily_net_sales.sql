SELECT
    sku, marketplace, date,
    a.qty AS amazon_qty,
    coalesce(l.qty, 0) AS liquidation_qty,
    coalesce(p.promotion_qty, 0) AS promotion_qty,
    a.qty - coalesce(l.qty, 0) - coalesce(p.promotion_qty, 0) AS net_qty,
    a.unit_price
FROM (SELECT * FROM daily_sales WHERE kind = 'Amazon') AS a
LEFT JOIN (SELECT * FROM daily_sales WHERE kind = 'Liquidation') AS l USING (sku, marketplace, date)
LEFT JOIN promotion_days AS p USING (sku, marketplace, date)
