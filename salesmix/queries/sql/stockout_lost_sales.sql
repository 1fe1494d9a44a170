WITH windows AS (
    SELECT
        sku, marketplace, month_start AS out_month, out_days AS lost_days,
        (month_start - to_months(unnest([0, 1, 2])))::DATE AS month_start
    FROM months_out_of_stock
),
totals AS (
    SELECT
        sku, marketplace, out_month, lost_days,
        sum(day(last_day(month_start)) - coalesce(out_days, 0))::INTEGER AS in_stock_days,
        coalesce(sum(qty), 0) AS sold_qty
    FROM windows
    LEFT JOIN months_out_of_stock USING (sku, marketplace, month_start)
    LEFT JOIN amazon_months USING (sku, marketplace, month_start)
    GROUP BY ALL
)
SELECT
    sku, marketplace, out_month AS month_start, lost_days AS out_days, in_stock_days, sold_qty,
    greatest(sold_qty, 0) / nullif(in_stock_days, 0) * lost_days AS lost_qty
FROM totals
