"""Reference implementations in plain DuckDB SQL, used by tests to validate query results."""

URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
), urls AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           part.path AS path
    FROM parts
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT number, is_item, id, size, place, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT number, is_item, id, len(words) AS size, unnest(words) AS word, unnest(range(size)) AS place
          FROM worded)
), found AS (
    SELECT cut.number, item.id::VARCHAR AS item_id, unnest(range(cut.place, cut.place + len(cut.run))) AS hit
    FROM (SELECT number, place, run[:width] AS run FROM runs, widths WHERE NOT is_item) cut
    JOIN runs item ON item.run = cut.run AND item.is_item AND len(item.run) = least(item.size, 10)
), hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM found GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.number IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.number = worded.number WHERE NOT is_item
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), copies AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS last_id,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, last_id, NULL) AS refers_to
FROM copies
"""
