WITH entries AS (
    SELECT DISTINCT * FROM type_history
    UNION ALL
    SELECT replace(kind, 'Liquidation', 'Liquidations'), sku, marketplace, date, qty, unit_price
    FROM daily_sales
    WHERE kind <> 'Amazon'
)
SELECT
    sales_type, sku, marketplace, date_trunc('month', date)::DATE AS month_start,
    brand, product_group,
    coalesce(sum(qty), 0) AS sales_qty,
    avg(unit_price) AS avg_sale_price,
    coalesce(sum(qty), 0) * avg(unit_price) AS revenue
FROM entries
JOIN complete_products USING (sku)
WHERE marketplace IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
