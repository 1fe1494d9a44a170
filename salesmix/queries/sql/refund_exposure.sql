SELECT
    sku, marketplace, date_trunc('month', date)::DATE AS month_start,
    sum(qty) AS sold_qty,
    coalesce(sum(qty) FILTER (lower(trim(refunded, ' ')) = 'yes'), 0) AS refunded_qty,
    coalesce(sum(price) FILTER (lower(trim(refunded, ' ')) = 'yes'), 0) AS refunded_receipts,
    coalesce(sum(qty) FILTER (lower(trim(refunded, ' ')) = 'requested'), 0) AS requested_qty,
    refunded_qty / sold_qty AS refund_rate
FROM clean_orders
JOIN listing_skus USING (asin)
WHERE marketplace IS NOT NULL AND qty > 0
GROUP BY sku, marketplace, month_start
HAVING refunded_qty + requested_qty > 0
