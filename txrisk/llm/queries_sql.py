"""Naive DuckDB SQL reference implementations for some of the predefined corpus reports."""

import string


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_LOWER_TEXT = _lower_ascii("coalesce(text, '')")
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0
),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
),
phrases AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM phrases JOIN windows USING (size, phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead) AS shingle
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, target FROM reached JOIN links ON source = other
),
components AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size, doc_id = component_id AS kept
FROM components LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
rests AS (SELECT page_id, if(contains(url, '://'), url[instr(url, '://') + 3:], '') AS rest FROM pages),
urls AS (
    SELECT row_number() OVER () AS row_no, page_id, {_lower_ascii("regexp_extract(rest, '^[^/?#]*')")} AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rests
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(domain || prefix) DESC) = 1
"""
