WITH units (marketplace, date, measure, qty) AS (
    SELECT marketplace, date, 'ordered', qty FROM clean_orders
    UNION ALL
    SELECT marketplace, date, 'unmapped', qty FROM clean_orders ANTI JOIN listing_skus USING (asin)
    UNION ALL
    SELECT marketplace, date, channel, qty FROM sku_orders
    UNION ALL
    SELECT marketplace, date, 'liquidation', liquidation_qty FROM daily_net_sales
    UNION ALL
    SELECT marketplace, date, 'promotion', promotion_qty FROM daily_net_sales
    UNION ALL
    SELECT marketplace, date, 'no_product', net_qty
    FROM daily_net_sales
    ANTI JOIN complete_products USING (sku)
    UNION ALL
    SELECT marketplace, month_start, if(ppc_total IS NULL, 'no_ppc_total', 'attributed'), net_qty
    FROM monthly_net_sales
    LEFT JOIN group_ppc_totals USING (marketplace, month_start, brand, product_group)
)
SELECT
    marketplace,
    date_trunc('month', date)::DATE AS month_start,
    sum(if(measure = 'ordered', qty, 0)) AS ordered,
    sum(if(measure IN ('Amazon', 'Non-Amazon', 'unmapped'), qty, 0))
        - sum(if(measure = 'ordered', qty, 0)) AS duplicated,
    sum(if(measure = 'unmapped', qty, 0)) AS unmapped,
    sum(if(measure = 'Non-Amazon', qty, 0)) AS non_amazon,
    sum(if(measure = 'liquidation', qty, 0)) AS liquidation,
    sum(if(measure = 'promotion', qty, 0)) AS promotion,
    sum(if(measure = 'no_product', qty, 0)) AS no_product,
    sum(if(measure = 'no_ppc_total', qty, 0)) AS no_ppc_total,
    sum(if(measure = 'attributed', qty, 0)) AS attributed
FROM units
WHERE marketplace IS NOT NULL
GROUP BY ALL
