SELECT o.sku, marketplace, date, qty, price, unit_price
FROM sku_orders AS o
JOIN price_limits AS l ON l.sku = o.sku AND l.month_start = date_trunc('month', o.date)
WHERE channel = 'Amazon' AND unit_price <= price_limit
