WITH cells AS (
    SELECT
        sku,
        limit_month,
        TRY_CAST(regexp_extract(
            trim(COLUMNS(['limit_year', 'normal_price', 'liquidation_limit']), ' '),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE)
    FROM liquidation_limits
)
SELECT
    sku,
    CASE WHEN trunc(limit_year) BETWEEN 1 AND 9999
        THEN make_date(CAST(trunc(limit_year) AS BIGINT), m.number, 1)
    END AS month_start,
    CASE WHEN isfinite(normal_price) THEN normal_price END AS normal_price,
    CASE WHEN isfinite(liquidation_limit) THEN liquidation_limit END AS liquidation_limit
FROM cells
LEFT JOIN month_names AS m ON m.name = lower(trim(limit_month, ' '))
