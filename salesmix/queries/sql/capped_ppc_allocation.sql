-- A SKU is capped if the factor at which it reaches its cap hands out at most the group's total.
WITH weighted AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY marketplace, month_start, brand, product_group) AS group_id,
        greatest(coalesce(ppc_total, 0), 0) AS target,
        greatest(net_qty, 0) AS cap,
        greatest(smoothed_portion, 0) AS weight
    FROM monthly_portions
    LEFT JOIN group_ppc_totals USING (marketplace, month_start, brand, product_group)
),
decided AS (
    SELECT
        a.group_id, a.sku, a.cap, a.weight, a.target,
        sum(least(b.cap, a.cap / a.weight * b.weight)) <= a.target AS is_capped
    FROM weighted AS a
    JOIN weighted AS b USING (group_id)
    WHERE a.weight > 0
    GROUP BY a.group_id, a.sku, a.cap, a.weight, a.target
),
handed AS (
    SELECT
        group_id, sku,
        CASE WHEN is_capped THEN cap
            ELSE weight * (target - sum(if(is_capped, cap, 0)) OVER same_group)
                / sum(if(is_capped, 0, weight)) OVER same_group
        END AS units
    FROM decided
    WINDOW same_group AS (PARTITION BY group_id)
)
SELECT
    sku, marketplace, month_start, net_qty,
    coalesce(units, 0) AS ppc_qty,
    if(abs(net_qty - ppc_qty) <= 0.000001, 0, net_qty - ppc_qty) AS organic_qty
FROM weighted
LEFT JOIN handed USING (group_id, sku)
