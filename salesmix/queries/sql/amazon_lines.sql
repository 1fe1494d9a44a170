SELECT *, date_trunc('month', date)::DATE AS month_start FROM sku_orders WHERE channel = 'Amazon'
