"""DuckDB SQL reference implementations that the tests compare the corpus queries against."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY text) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    doc_id = min(doc_id) OVER (PARTITION BY text) AS kept,
    sha256(text) AS text_sha256
FROM texts
"""

URL_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    page_id,
    urls.host,
    urls.path,
    rules.host || rules.path AS rule,
    coalesce(rules.verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
    if(payload_bytes >= 1000 AND page_id < latest, latest, NULL) AS refers_to
FROM payloads
"""
