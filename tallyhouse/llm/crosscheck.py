"""DuckDB reference queries for validating the results of selected corpus queries.

They read views named after the input tables and use brute-force, all-pairs comparison.
"""

_WORDS_SQL = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+')"
_SHINGLES_SQL = """list_distinct(list_transform(
    range(1, len(words) - width + 2),
    lambda start: array_to_string(words[start:start + width - 1], ' ')))"""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block'),
           ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block')
),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT DISTINCT item_id, {_WORDS_SQL} AS words, least(len(words), 5) AS width FROM benchmark
),
wanted AS (
    SELECT item_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (SELECT item_id, {_SHINGLES_SQL} AS shingles FROM items WHERE width > 0)
),
held AS (
    SELECT doc_id, unnest({_SHINGLES_SQL}) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
         (SELECT DISTINCT width FROM items WHERE width > 0)
),
leaks AS (
    SELECT doc_id, count(*) / size AS share FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, size HAVING share >= 0.5
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_SQL} AS words, least(len(words), 5) AS width FROM documents
),
held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (SELECT doc_id, {_SHINGLES_SQL} AS shingles FROM split WHERE width > 0)
),
texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
    UNION
    SELECT one.doc_id, other.doc_id FROM texts AS one JOIN texts AS other USING (text)
),
reached(doc_id, member) AS (
    FROM links
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, class_id, class_size, n_links, n_similar_texts
FROM (SELECT doc_id, min(member) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id)
JOIN (SELECT links.doc_id, count(*) - 1 AS n_links, count(DISTINCT text) - 1 AS n_similar_texts
      FROM links JOIN texts ON texts.doc_id = partner GROUP BY links.doc_id) USING (doc_id)
"""
