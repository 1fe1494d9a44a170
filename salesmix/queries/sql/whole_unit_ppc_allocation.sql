WITH weighted AS (
    SELECT
        *,
        greatest(coalesce(ppc_total, 0), 0) AS target,
        (greatest(net_qty, 0) * 1000000)::HUGEINT AS weight
    FROM monthly_net_sales
    LEFT JOIN group_ppc_totals USING (marketplace, month_start, brand, product_group)
),
quotas AS (
    SELECT
        *,
        nullif(sum(weight) OVER same_group, 0) AS total,
        target * weight // total AS units,
        target * weight % total AS remainder
    FROM weighted
    WINDOW same_group AS (PARTITION BY marketplace, month_start, brand, product_group)
),
ranked AS (
    SELECT
        *,
        target - sum(units) OVER same_group AS left_over,
        row_number() OVER (same_group ORDER BY weight > 0 DESC, remainder DESC, sku) AS place
    FROM quotas
    WINDOW same_group AS (PARTITION BY marketplace, month_start, brand, product_group)
)
SELECT
    sku, marketplace, month_start, net_qty,
    if(weight > 0, units + (place <= left_over)::INTEGER, 0)::BIGINT AS ppc_orders,
    net_qty - ppc_orders AS organic_qty
FROM ranked
