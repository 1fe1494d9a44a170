WITH cells AS (
    SELECT
        *,
        try_strptime(
            regexp_extract(end_date, '^ *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})([ T]|$)', 1),
            ['%Y-%m-%d', '%m/%d/%Y']
        ) AS written,
        CASE WHEN year(written) >= 1 THEN written END AS ended
    FROM stockout_lines
)
SELECT
    marketplace, asin, out_of_stock_days, file_name,
    year(ended)::INTEGER AS year, monthname(ended) AS month, day(ended)::INTEGER AS day
FROM cells
