WITH lags AS (
    SELECT
        marketplace, date_diff('month', date, exported_at)::INTEGER AS lag_months,
        count(*) AS line_count, sum(qty) AS qty
    FROM typed_orders
    WHERE reason IS NULL AND marketplace IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(line_count) OVER (PARTITION BY marketplace ORDER BY lag_months)
        / sum(line_count) OVER (PARTITION BY marketplace) AS arrived_share
FROM lags
