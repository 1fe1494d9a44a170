WITH lookups (table_name, lookup_key, period, answers, row_count) AS (
    SELECT 'asin_map', asin, '', count(DISTINCT sku), count(sku)
    FROM asin_map
    GROUP BY asin
    UNION ALL
    SELECT 'product_map', sku, '', count(DISTINCT (brand, product_group)), count(*)
    FROM product_map
    GROUP BY sku
    UNION ALL
    SELECT
        'liquidation_limits', sku, strftime(month_start, '%Y-%m'),
        count(DISTINCT price_limit), count(*)
    FROM usable_limits
    GROUP BY sku, month_start
)
SELECT * FROM lookups WHERE lookup_key IS NOT NULL AND answers > 1
