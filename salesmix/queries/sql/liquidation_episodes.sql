WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY sku, marketplace ORDER BY date) AS pause
    FROM daily_sales
    WHERE kind = 'Liquidation'
),
started AS (
    SELECT
        *,
        max(date) FILTER (pause IS NULL OR pause > 14)
            OVER (PARTITION BY sku, marketplace ORDER BY date) AS first_date
    FROM days
)
SELECT
    sku, marketplace, first_date, max(date) AS last_date, count(*) AS sale_days,
    sum(qty) AS qty, min(unit_price) AS lowest_price
FROM started
GROUP BY ALL
