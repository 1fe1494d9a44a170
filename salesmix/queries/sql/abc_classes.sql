WITH receipts AS (
    SELECT
        marketplace, year(date)::INTEGER AS year, sku,
        sum(floor(price * 100 + 0.5)::BIGINT) AS cents
    FROM sku_orders
    WHERE marketplace IS NOT NULL
    GROUP BY ALL
    HAVING cents > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS place,
        sum(cents) OVER best_first AS running,
        sum(cents) OVER (PARTITION BY marketplace, year) AS total
    FROM receipts
    WINDOW best_first AS (PARTITION BY marketplace, year ORDER BY cents DESC, sku)
)
SELECT
    marketplace, year, sku, cents::BIGINT AS receipts_cents, place,
    running / total AS cumulative_share,
    CASE
        WHEN (running - cents) * 100 < total * 80 THEN 'A'
        WHEN (running - cents) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
