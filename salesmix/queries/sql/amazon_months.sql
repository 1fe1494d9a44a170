SELECT sku, marketplace, month_start, sum(qty) AS qty, avg(unit_price) AS unit_price
FROM amazon_days
GROUP BY ALL
