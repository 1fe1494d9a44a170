WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY sku, marketplace ORDER BY date) AS gap
    FROM daily_net_sales
    WHERE net_qty > 0
),
series AS (
    SELECT
        sku, marketplace, count(*) AS demand_days, max(date) AS last_date,
        list(net_qty ORDER BY date) AS sizes,
        list(gap::DOUBLE ORDER BY date) FILTER (gap IS NOT NULL) AS gaps
    FROM days
    GROUP BY ALL
    HAVING demand_days >= 2
)
SELECT
    sku, marketplace, demand_days, last_date,
    list_reduce(sizes, lambda level, x: 0.9 * level + 0.1 * x) AS demand_size,
    list_reduce(gaps, lambda level, x: 0.9 * level + 0.1 * x) AS gap_days,
    demand_size / gap_days AS daily_rate
FROM series
