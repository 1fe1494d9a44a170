WITH rounded AS (
    SELECT
        sku, marketplace, month_start,
        ppc_total * smoothed_portion AS advertised,
        [
            CASE WHEN abs(x - floor(x) - 0.5) <= 0.00001
                THEN floor(x) + abs(floor(x) % 2)
                ELSE round(x)
            END
            FOR x IN [net_qty, avg_sale_price, advertised, net_qty - advertised]
        ] AS whole
    FROM monthly_portions
    LEFT JOIN group_ppc_totals USING (marketplace, month_start, brand, product_group)
)
SELECT
    sku, marketplace, month_start, whole[1]::BIGINT AS product_sum, whole[2] AS avg_sale_price,
    whole[3]::BIGINT AS ppc_orders, whole[4]::BIGINT AS organic_orders
FROM rounded
