SELECT marketplace, asin, month_start, min(out_of_stock_days) AS out_of_stock_days
FROM dated_stockout_lines
WHERE marketplace IS NOT NULL AND asin IS NOT NULL AND month_start IS NOT NULL
GROUP BY ALL
