WITH lines AS (
    SELECT
        s.sku, marketplace, date, exported_at,
        unnest(CASE
            WHEN sales_channel = 'Non-Amazon' THEN ['Non-Amazon']
            WHEN line_price / qty <= price_limit THEN ['Amazon', 'Liquidation']
            ELSE ['Amazon']
        END) AS kind
    FROM typed_orders
    JOIN listing_skus AS s USING (asin)
    LEFT JOIN price_limits AS l ON l.sku = s.sku AND l.month_start = date_trunc('month', date)
    WHERE reason IS NULL
)
SELECT d.*, max(exported_at) AS last_exported_at
FROM daily_sales AS d
JOIN lines USING (kind, sku, marketplace, date)
GROUP BY ALL
