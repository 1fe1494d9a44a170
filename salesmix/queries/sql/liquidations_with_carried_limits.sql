SELECT
    o.sku, marketplace, o.month_start, l.month_start AS limit_month, price_limit,
    sum(qty) AS amazon_qty,
    coalesce(sum(qty) FILTER (unit_price <= price_limit), 0) AS liquidation_qty
FROM amazon_lines AS o
ASOF LEFT JOIN price_limits AS l ON l.sku = o.sku AND l.month_start <= o.month_start
WHERE marketplace IS NOT NULL
GROUP BY ALL
