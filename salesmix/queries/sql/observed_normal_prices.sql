WITH paid AS (
    SELECT sku, month_start, floor(unit_price * 100 + 0.5) AS cents
    FROM amazon_lines
    WHERE qty > 0 AND unit_price > 0
),
votes AS (
    SELECT m.sku, m.month_start, cents, count(*) AS lines
    FROM (SELECT DISTINCT sku, month_start FROM paid) AS m
    JOIN paid AS p
        ON p.sku = m.sku AND date_diff('month', p.month_start, m.month_start) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT
    sku, month_start,
    (sum(lines) OVER (PARTITION BY sku, month_start))::BIGINT AS line_count,
    cents / 100 AS observed_price, lines AS lines_at_price, normal_price AS sheet_price
FROM votes
LEFT JOIN price_limits USING (sku, month_start)
QUALIFY row_number() OVER (PARTITION BY sku, month_start ORDER BY lines DESC, cents DESC) = 1
