SELECT
    sku, marketplace, date,
    CASE WHEN sales_channel = 'Non-Amazon' THEN 'Non-Amazon' ELSE 'Amazon' END AS channel,
    qty, price, unit_price
FROM clean_orders
JOIN listing_skus USING (asin)
