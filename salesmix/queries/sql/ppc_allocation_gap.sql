WITH handed AS (SELECT * FROM allocate_ppc JOIN product_lookup USING (sku))
SELECT
    marketplace, month_start, brand, product_group,
    ppc_total AS reported,
    coalesce(sum(ppc_orders), 0)::BIGINT AS allocated,
    coalesce(sum(ppc_orders), 0)::BIGINT - ppc_total AS gap,
    count(sku) AS skus,
    count(*) FILTER (organic_orders < 0) AS negative_organic_skus
FROM handed
FULL JOIN group_ppc_totals USING (marketplace, month_start, brand, product_group)
GROUP BY 1, 2, 3, 4, ppc_total
