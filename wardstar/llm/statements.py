"""DuckDB reference queries for tests, covering the logic that can be expressed in plain SQL."""

EXACT_DUPLICATES = r"""
SELECT doc_id,
       min(doc_id) OVER alike AS keep_id,
       count(*) OVER alike AS group_size,
       row_number() OVER (alike ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
      FROM documents)
WINDOW alike AS (PARTITION BY normalised)
"""

BASE_SECRET_COUNTS = r"""
SELECT doc_id,
       len([value FOR value IN regexp_extract_all(
               body, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?'
                     || '([A-Za-z0-9+/_.=-]+)', 1) IF length(value) >= 12]) AS n_assign,
       len([key FOR key IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(key) >= 18])
           AS n_access,
       len([run FOR run IN regexp_extract_all(body, '[0-9a-f]+') IF length(run) >= 16]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""

LISTED_URL_RULES = r"""
WITH listed(host, path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT arg_max(listed.host || listed.path, length(listed.host || listed.path))
        FROM listed
        WHERE ends_with('.' || parts.host, '.' || listed.host)
          AND starts_with(parts.path, listed.path)) AS rule
FROM parts
"""
