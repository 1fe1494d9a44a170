SELECT
    sku, marketplace, month_start,
    least(out_of_stock_days, day(last_day(month_start)))::INTEGER AS out_days
FROM stockout_per_sku
WHERE out_of_stock_days > 0
