SELECT
    marketplace, asin, ppc_orders, file_name, exported_at,
    coalesce(
        report_date,
        CASE WHEN report_year BETWEEN 1 AND 9999
            THEN try(make_date(report_year, m.number, report_day))
        END
    ) AS date
FROM ppc_lines
LEFT JOIN month_names AS m ON m.name = lower(trim(report_month, ' '))
