SELECT
    marketplace, asin, out_of_stock_days, file_name,
    make_date(
        TRY_CAST(regexp_extract(file_name, '(?:^|\D)((?:19|20)\d\d)(?:\D|$)', 1) AS BIGINT),
        (
            SELECT arg_min(number, instr(lower(file_name), name))
            FROM month_names
            WHERE contains(lower(file_name), name)
        ),
        1
    ) AS month_start
FROM stockout_lines
