WITH shares AS (
    SELECT
        *,
        sum(net_qty) OVER (PARTITION BY marketplace, month_start, brand, product_group) AS total,
        CASE WHEN total = 0 THEN 0 ELSE net_qty / total END AS portion
    FROM monthly_net_sales
)
SELECT
    *,
    (portion + coalesce(lag(portion) OVER series, portion)) / 2 AS smoothed_portion
FROM shares
WINDOW series AS (PARTITION BY sku, marketplace ORDER BY month_start)
