WITH promoted AS (
    SELECT sku, marketplace, date, true AS is_promoted
    FROM promotion_days
    WHERE largest_entry > 0
),
windows AS (
    SELECT sku, marketplace, date AS promoted_on, date - unnest(range(29))::INTEGER AS date
    FROM promoted
),
totals AS (
    SELECT
        sku, marketplace, promoted_on,
        sum(coalesce(qty, 0)) FILTER (date = promoted_on) AS sold_qty,
        (count(*) FILTER (is_promoted IS NULL))::INTEGER AS baseline_days,
        avg(coalesce(qty, 0)) FILTER (is_promoted IS NULL) AS baseline_qty
    FROM windows
    LEFT JOIN promoted USING (sku, marketplace, date)
    LEFT JOIN amazon_days USING (sku, marketplace, date)
    GROUP BY ALL
)
SELECT * RENAME (promoted_on AS date), sold_qty - baseline_qty AS lift_qty FROM totals
