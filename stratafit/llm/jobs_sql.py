"""Brute-force DuckDB SQL reference implementations of the exact corpus jobs, for small tables."""

_words_sql = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')".format
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_WORDS = f"""
WITH split AS (SELECT doc_id, {_words_sql("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS content, count(*) OVER ahead = 50 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats FROM windows
),
kept AS (
    SELECT doc_id, place, word FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
),
joined AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN joined USING (doc_id)
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_words_sql(_LOWER_CASE_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[n + 1], words[n + 2], words[n + 3], words[n + 4])
        FOR n IN range(greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = d.doc_id) AS n_links
FROM documents d
"""
