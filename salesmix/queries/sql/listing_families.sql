WITH RECURSIVE reached (sku, relative) AS (
    SELECT sku, sku FROM listing_skus
    UNION
    SELECT r.sku, b.sku
    FROM reached AS r
    JOIN listing_skus AS a ON a.sku = r.relative
    JOIN listing_skus AS b ON b.asin = a.asin
),
members AS (SELECT sku, min(relative) AS family FROM reached GROUP BY ALL),
sizes AS (
    SELECT family, count(DISTINCT sku) AS family_skus, count(DISTINCT asin) AS family_asins
    FROM members
    JOIN listing_skus USING (sku)
    GROUP BY ALL
)
SELECT sku, family, family_skus, family_asins FROM members JOIN sizes USING (family)
