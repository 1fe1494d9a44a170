SELECT *, normal_price * (1 - liquidation_limit) AS price_limit
FROM typed_limits
WHERE COLUMNS(*) IS NOT NULL
