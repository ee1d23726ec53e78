"""DuckDB equivalents of the jobs in ``quartier.llm.queries`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS} AS w, least(len(w), 10) AS n FROM benchmark WHERE n > 0),
known AS (SELECT item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS gram
          FROM items),
windows AS (SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS i,
                   unnest([array_to_string(w[j:j + n - 1], ' ') FOR j IN range(1, len(w) - n + 2)]) AS gram
            FROM docs, (SELECT DISTINCT n FROM items)),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS word
         FROM windows JOIN known USING (n, gram)),
found AS (SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS items
          FROM hits GROUP BY 1)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD_PATTERN}) AS w FROM documents),
sets AS (SELECT doc_id, list_distinct([array_to_string(w[i + 1:i + 4], ' ')
                                       FOR i IN range(greatest(len(w) - 3, sign(len(w))))]) AS s
         FROM docs),
shingles AS (SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets),
links AS (SELECT a.doc_id AS a, b.doc_id AS b FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id
          GROUP BY 1, 2, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (SELECT doc_id, doc_id AS other FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, len(s) AS n_shingles, (SELECT min(other) FROM reached r WHERE r.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sets"""

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256({_LOWERED}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_LOWERED})"""

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS w FROM documents),
windows AS (SELECT doc_id, unnest(range(1, len(w) - 11)) AS i,
                   unnest([array_to_string(w[j:j + 12], ' ') FOR j IN range(1, len(w) - 11)]) AS gram FROM docs),
later AS (SELECT doc_id, i FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY gram)),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM docs),
kept AS (SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
         FROM words ANTI JOIN (SELECT doc_id, unnest(range(i, i + 13)) AS place FROM later) USING (doc_id, place)
         GROUP BY 1)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed, sha256({_TEXT}) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""
