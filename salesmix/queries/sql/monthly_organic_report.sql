SELECT * RENAME (sales_qty AS qty) FROM sales_summary WHERE sales_type = 'Organic'
