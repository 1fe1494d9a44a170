SELECT sku, month_start, normal_price, liquidation_limit, 'kept' AS origin FROM price_limits
UNION ALL
SELECT *, 'default' FROM default_limit_months ANTI JOIN price_limits USING (sku, month_start)
