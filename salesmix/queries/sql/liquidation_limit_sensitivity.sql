WITH trials AS (
    SELECT *, unnest(range(5, 55, 5))::INTEGER AS limit_pct
    FROM amazon_lines
    JOIN price_limits USING (sku, month_start)
    WHERE marketplace IS NOT NULL
),
tested AS (
    SELECT *, unit_price <= normal_price * (1 - limit_pct::DOUBLE / 100) AS is_below FROM trials
)
SELECT
    marketplace, month_start, limit_pct,
    sum(qty) AS tested_qty,
    count(*) FILTER (is_below) AS liquidation_lines,
    coalesce(sum(qty) FILTER (is_below), 0) AS liquidation_qty
FROM tested
GROUP BY ALL
