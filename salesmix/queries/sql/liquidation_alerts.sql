WITH days AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start
    FROM daily_sales
    WHERE kind = 'Liquidation'
),
running AS (
    SELECT
        sku, marketplace, month_start, date AS alert_date,
        sum(qty) OVER (PARTITION BY sku, marketplace, month_start ORDER BY date) AS qty_at_alert,
        sum(qty) OVER (PARTITION BY sku, marketplace, month_start) AS month_qty
    FROM days
)
SELECT *
FROM running
WHERE qty_at_alert >= 10
QUALIFY row_number() OVER (PARTITION BY sku, marketplace, month_start ORDER BY alert_date) = 1
