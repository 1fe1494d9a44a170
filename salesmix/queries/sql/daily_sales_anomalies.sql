WITH sold AS (
    SELECT marketplace, brand, month_start, date, sum(qty) AS units
    FROM amazon_days
    JOIN product_lookup USING (sku)
    WHERE brand IS NOT NULL
    GROUP BY ALL
),
every_day AS (
    SELECT
        *, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT marketplace, brand, month_start FROM sold)
),
centred AS (
    SELECT
        *,
        coalesce(units, 0) AS qty,
        median(qty) OVER (PARTITION BY marketplace, brand, month_start) AS median_qty
    FROM every_day
    LEFT JOIN sold USING (marketplace, brand, month_start, date)
)
SELECT
    marketplace, brand, date, qty, median_qty,
    median(abs(qty - median_qty)) OVER (PARTITION BY marketplace, brand, month_start) AS mad,
    (qty - median_qty) / greatest(mad, 1) AS score
FROM centred
QUALIFY abs(score) > 5
