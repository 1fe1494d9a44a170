SELECT
    d.sku, d.marketplace, d.date, d.net_qty,
    sum(e.net_qty) FILTER (d.date - e.date <= 6) AS qty_7d,
    sum(e.net_qty) AS qty_28d,
    count(*) AS sale_days_28d,
    sum(e.net_qty) / 28 AS velocity
FROM daily_net_sales AS d
JOIN daily_net_sales AS e
    ON e.sku = d.sku AND e.marketplace = d.marketplace AND d.date - e.date BETWEEN 0 AND 27
GROUP BY ALL
