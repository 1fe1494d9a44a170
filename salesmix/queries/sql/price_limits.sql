SELECT *
FROM usable_limits
QUALIFY row_number() OVER (
    PARTITION BY sku, month_start ORDER BY price_limit DESC, normal_price DESC, liquidation_limit
) = 1
