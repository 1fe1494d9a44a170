WITH files AS (
    SELECT file_name, row_number() OVER (ORDER BY min(exported_at), file_name) AS arrival
    FROM order_lines
    GROUP BY file_name
),
lines AS (
    SELECT
        file_name, arrival,
        (order_date, marketplace, asin, price, qty, refunded, sales_channel, customer_pays) AS cells
    FROM order_lines
    JOIN files USING (file_name)
),
compared AS (SELECT *, min(arrival) OVER (PARTITION BY cells) AS first_arrival FROM lines)
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (first_arrival < arrival) AS seen_before,
    count(*) - count(DISTINCT cells) AS repeated_within
FROM compared
GROUP BY ALL
