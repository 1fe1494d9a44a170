WITH centred AS (
    SELECT
        *,
        ln(qty) - avg(ln(qty)) OVER series AS y,
        ln(unit_price) - avg(ln(unit_price)) OVER series AS x
    FROM amazon_months
    WHERE qty > 0.000001 AND unit_price > 0.000001
    WINDOW series AS (PARTITION BY sku, marketplace)
)
SELECT
    brand, product_group, count(*) AS observations, count(DISTINCT (sku, marketplace)) AS series,
    CASE
        WHEN sum(x * x) < 0.000001 THEN NULL
        WHEN abs(sum(x * y) / sum(x * x)) <= 0.000001 THEN 0
        ELSE sum(x * y) / sum(x * x)
    END AS elasticity
FROM centred
JOIN complete_products USING (sku)
GROUP BY ALL
