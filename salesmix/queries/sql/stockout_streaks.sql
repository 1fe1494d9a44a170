WITH flagged AS (
    SELECT
        *,
        lag(month_start) OVER (PARTITION BY sku, marketplace ORDER BY month_start)
            IS DISTINCT FROM month_start - INTERVAL 1 MONTH AS starts_streak
    FROM months_out_of_stock
),
started AS (
    SELECT
        *,
        max(month_start) FILTER (starts_streak)
            OVER (PARTITION BY sku, marketplace ORDER BY month_start) AS first_month
    FROM flagged
)
SELECT
    sku, marketplace, first_month, max(month_start) AS last_month,
    count(*)::INTEGER AS months, sum(out_days)::BIGINT AS out_days
FROM started
GROUP BY ALL
