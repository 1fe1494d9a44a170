SELECT sku, marketplace, month_start, portion, smoothed_portion FROM monthly_portions
