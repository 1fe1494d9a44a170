SELECT *, date_trunc('month', date)::DATE AS month_start FROM daily_sales WHERE kind = 'Amazon'
