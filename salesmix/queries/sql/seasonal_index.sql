WITH sold AS (
    SELECT marketplace, brand, product_group, month_start, sum(net_qty) AS qty
    FROM monthly_net_sales
    GROUP BY ALL
),
spans AS (
    SELECT
        marketplace, brand, product_group,
        generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) AS months
    FROM sold
    GROUP BY ALL
),
every_month AS (
    SELECT * EXCLUDE (months), unnest(months)::DATE AS month_start
    FROM spans
    WHERE len(months) >= 12
),
means AS (
    SELECT
        marketplace, brand, product_group, month(month_start)::INTEGER AS month_number,
        count(*)::INTEGER AS years, avg(coalesce(qty, 0)) AS mean_qty
    FROM every_month
    LEFT JOIN sold USING (marketplace, brand, product_group, month_start)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN avg(mean_qty) OVER series >= 0.000001
        THEN mean_qty / avg(mean_qty) OVER series
    END AS season_index
FROM means
WINDOW series AS (PARTITION BY marketplace, brand, product_group)
