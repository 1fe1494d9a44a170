WITH levels AS (
    SELECT 'group' AS level, * FROM monthly_facts
    UNION ALL
    SELECT 'brand', * REPLACE (NULL AS product_group) FROM monthly_facts
    UNION ALL
    SELECT 'country', * REPLACE (NULL AS brand, NULL AS product_group) FROM monthly_facts
),
totals AS (
    SELECT
        level, country, month_start, brand, product_group, sales_type,
        count(DISTINCT sku) AS skus, sum(sales_qty) AS sales_qty, sum(revenue) AS revenue
    FROM levels
    GROUP BY ALL
)
SELECT *, sales_qty / nullif(sum(sales_qty) OVER cell, 0) AS qty_share
FROM totals
WINDOW cell AS (PARTITION BY level, country, month_start, brand, product_group)
