WITH lines AS (
    SELECT channel AS kind, sku, marketplace, date, qty, unit_price FROM sku_orders
    UNION ALL
    SELECT 'Liquidation', sku, marketplace, date, qty, unit_price FROM liquidation_orders
)
SELECT
    kind, sku, marketplace, date,
    count(*) AS line_count, sum(qty) AS qty, avg(unit_price) AS unit_price
FROM lines
WHERE marketplace IS NOT NULL
GROUP BY ALL
