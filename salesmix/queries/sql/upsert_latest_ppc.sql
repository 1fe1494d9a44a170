SELECT marketplace, asin, date, ppc_orders, file_name, exported_at
FROM dated_ppc_lines
WHERE marketplace IS NOT NULL AND asin IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY marketplace, asin, date
    ORDER BY exported_at DESC, file_name DESC, ppc_orders DESC NULLS LAST
) = 1
