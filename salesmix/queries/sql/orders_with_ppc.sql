WITH sold AS (
    SELECT marketplace, asin, date, sum(qty) AS units
    FROM clean_orders
    WHERE marketplace IS NOT NULL AND asin IS NOT NULL
        AND sales_channel IS DISTINCT FROM 'Non-Amazon'
    GROUP BY ALL
),
reported AS (
    SELECT marketplace, asin, date, coalesce(sum(ppc_orders), 0)::BIGINT AS advertised
    FROM dedupe_ppc_exports
    GROUP BY ALL
)
SELECT
    marketplace, asin, date,
    coalesce(units, 0) AS sold_qty,
    coalesce(advertised, 0) AS ppc_orders,
    CASE WHEN units IS NULL THEN 'ppc' WHEN advertised IS NULL THEN 'orders' ELSE 'both' END
        AS found_in,
    ppc_orders > 0 AND ppc_orders > sold_qty AS ppc_exceeds
FROM sold
FULL JOIN reported USING (marketplace, asin, date)
