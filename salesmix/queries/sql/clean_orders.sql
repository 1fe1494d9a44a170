SELECT
    date, marketplace, asin, line_price AS price, qty, line_price / qty AS unit_price,
    refunded, sales_channel, amount_paid AS customer_pays, file_name
FROM typed_orders
WHERE reason IS NULL
