SELECT DISTINCT marketplace, asin, date, ppc_orders
FROM dated_ppc_lines
WHERE marketplace IS NOT NULL AND asin IS NOT NULL AND date IS NOT NULL
