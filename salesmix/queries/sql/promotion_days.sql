SELECT sku, marketplace, date, coalesce(sum(qty), 0) AS promotion_qty, max(qty) AS largest_entry
FROM (SELECT DISTINCT * FROM type_history WHERE sales_type = 'Promotions')
WHERE sku IS NOT NULL AND marketplace IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
