SELECT
    marketplace, date_trunc('month', date)::DATE AS month_start, brand, product_group,
    coalesce(sum(ppc_orders), 0)::BIGINT AS ppc_total
FROM dedupe_ppc_per_sku
JOIN complete_products USING (sku)
GROUP BY ALL
