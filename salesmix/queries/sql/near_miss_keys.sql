WITH unmatched (key_kind, written) AS (
    SELECT 'asin', asin FROM unmapped_asins
    UNION
    SELECT 'sku', sku FROM skus_missing_product WHERE reason = 'not_listed'
),
known (known_kind, known_key) AS (
    SELECT 'asin', asin FROM listing_skus
    UNION
    SELECT 'sku', sku FROM product_lookup
)
SELECT key_kind, written, min(known_key) AS suggestion, count(*) AS candidates
FROM unmatched
JOIN known ON known_kind = key_kind AND lower(trim(known_key, ' ')) = lower(trim(written, ' '))
GROUP BY ALL
