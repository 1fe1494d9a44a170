WITH cells AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(
            trim(regexp_replace(price, '[$£,]', '', 'g'), ' '),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE) AS line_price,
        TRY_CAST(regexp_extract(
            trim(regexp_replace(customer_pays, '[$£,]', '', 'g'), ' '),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE) AS amount_paid,
        CAST(try_strptime(
            regexp_extract(order_date, '^ *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})([ T]|$)', 1),
            ['%Y-%m-%d', '%m/%d/%Y']
        ) AS DATE) AS date
    FROM order_lines
)
SELECT
    *,
    CASE
        WHEN NOT coalesce(isfinite(line_price), false) THEN 'price'
        WHEN NOT coalesce(isfinite(amount_paid), false) THEN 'customer_pays'
        WHEN date IS NULL OR year(date) < 1 THEN 'order_date'
        WHEN NOT coalesce(isfinite(qty), false) THEN 'missing_qty'
        WHEN qty = 0 THEN 'zero_qty'
    END AS reason
FROM cells
