WITH spells AS (
    SELECT *, greatest(least(stop_date, DATE '2020-02-29') - start_date + 1, 0)::INTEGER AS days
    FROM ad_campaigns
),
results AS (
    SELECT marketplace, asin, date, sum(ppc_orders) AS won, sum(qty) AS qty, sum(price) AS price
    FROM (
        SELECT marketplace, asin, date, ppc_orders FROM dedupe_ppc_exports
        UNION ALL BY NAME
        SELECT marketplace, asin, date, qty, price FROM clean_orders
        WHERE sales_channel IS DISTINCT FROM 'Non-Amazon'
    )
    GROUP BY ALL
),
covered AS (
    SELECT campaign_id, won, qty, price,
        count(*) OVER (PARTITION BY marketplace, asin, date) AS running
    FROM spells JOIN results USING (marketplace, asin)
    WHERE date >= start_date AND date < start_date + days
),
earned AS (
    SELECT campaign_id, sum(won / running) AS won, sum(qty / running) AS qty,
        sum(price / running) AS price
    FROM covered
    GROUP BY ALL
)
SELECT campaign_id, marketplace, asin, days,
    CASE WHEN isfinite(daily_spend) THEN days * daily_spend END AS spend,
    CASE WHEN abs(won) > 1e-6 THEN won ELSE 0 END AS ppc_orders,
    CASE WHEN abs(qty) > 1e-6 THEN qty ELSE 0 END AS sold_qty,
    CASE WHEN abs(price) > 1e-6 THEN price ELSE 0 END AS receipts,
    CASE WHEN won > 1e-6 THEN spend / won END AS cost_per_order
FROM spells LEFT JOIN earned USING (campaign_id)
