SELECT DISTINCT
    sku, step::DATE AS month_start, 29.97::DOUBLE AS normal_price, 0.2::DOUBLE AS liquidation_limit
FROM (
    SELECT sku, unnest(range(DATE '2017-01-01', DATE '2020-01-31', INTERVAL 1 MONTH)) AS step
    FROM product_map
    WHERE sku IS NOT NULL
)
