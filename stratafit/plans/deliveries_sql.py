"""DuckDB SQL reference queries for the delivery jobs."""

from stratafit.plans.articles_sql import COUNT_LIST
from stratafit.sources.schemas import TABLE_SCHEMAS, get_csv_header

_CSV_FIELD_PATTERN = """"(?:[^"]|"")*"|[^",]*"""

_LINE_CTES = rf"""
raw_lines AS (
    SELECT file_id, sent_at, unnest(texts) AS raw_line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM article_files)
),
lines AS (
    SELECT file_id, sent_at, line_no::INT AS line_no, raw_line,
           CASE WHEN regexp_full_match(raw_line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN [
               if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(raw_line || ',', '({_CSV_FIELD_PATTERN}),', 1)
           ] END AS fields
    FROM raw_lines WHERE raw_line <> ''
),
headings AS (
    SELECT file_id, len(fields) AS width, unnest(fields) AS heading,
           generate_subscripts(fields, 1) AS column_no
    FROM lines WHERE line_no = 1
),
cells AS (
    SELECT file_id, line_no, nullif(unnest(fields), '') AS cell,
           generate_subscripts(fields, 1) AS column_no
    FROM lines
    WHERE line_no > 1 AND (file_id, len(fields)) IN (SELECT (file_id, width) FROM headings)
)
"""

_EXPECTED_COLUMNS = ", ".join(
    f"({position}, '{get_csv_header(name)}', '{data_type}')"
    for position, (name, data_type) in enumerate(
        TABLE_SCHEMAS["articles"].items(), start=1
    )
)
_IS_INTEGER = "regexp_full_match(cell, '-?[0-9]+')"
_IS_DECIMAL = r"regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')"

_VALIDATION_CTES = f"""
{_LINE_CTES},
wanted(place, name, kind) AS (VALUES {_EXPECTED_COLUMNS}),
known AS (
    FROM headings JOIN wanted ON lower(heading) = name AND strlen(heading) = length(heading)
),
good_files AS (
    SELECT file_id FROM known GROUP BY ALL HAVING count(*) = 62 AND count(DISTINCT place) = 62
),
records AS (
    SELECT file_id, line_no, list(cell ORDER BY place) AS v,
           bool_and(cell IS NULL OR CASE kind
               WHEN 'bigint' THEN {_IS_INTEGER} AND try_cast(cell AS BIGINT) IS NOT NULL
               WHEN 'int' THEN {_IS_INTEGER} AND try_cast(cell AS INT) IS NOT NULL
               WHEN 'double' THEN {_IS_DECIMAL} AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE
               ELSE true
           END) AS numbers_fit
    FROM cells JOIN known USING (file_id, column_no) GROUP BY ALL
),
checked AS (
    SELECT *, CASE WHEN file_id NOT IN (FROM good_files) THEN 'header' WHEN v IS NULL THEN 'shape'
                   WHEN NOT numbers_fit THEN 'number' WHEN v[1] IS NULL THEN 'id' END AS reason
    FROM lines LEFT JOIN records USING (file_id, line_no) WHERE line_no > 1
),
accepted AS (
    SELECT file_id, line_no, v[1]::BIGINT AS text_id, v[2] AS url, v[3] AS label,
           v[4]::BIGINT AS totalwordscount, [c::BIGINT FOR c IN v[5:59]] AS counts,
           v[60]::INT AS sentence1st, v[61]::INT AS sentencelast, v[62]::DOUBLE AS txtcomplexity,
           sent_at
    FROM checked WHERE reason IS NULL
),
latest AS (
    SELECT * EXCLUDE (file_id, line_no, sent_at), file_id, line_no,
           count(*) OVER (PARTITION BY text_id) AS n_versions
    FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY text_id ORDER BY sent_at DESC, file_id DESC, line_no DESC
    ) = 1
)
"""

INGEST_ARTICLE_FILES = f"WITH {_VALIDATION_CTES} SELECT * EXCLUDE sent_at FROM accepted"

QUARANTINE_ARTICLE_LINES = f"""
WITH {_VALIDATION_CTES}
SELECT file_id, line_no, reason, raw_line FROM checked WHERE reason IS NOT NULL
"""

LATEST_DELIVERED_ARTICLES = f"WITH {_VALIDATION_CTES} FROM latest"

UPSERT_ARTICLES = f"""
WITH {_VALIDATION_CTES}
SELECT * EXCLUDE (file_id, line_no, n_versions),
       if(text_id IN (SELECT text_id FROM articles), 'replaced', 'inserted') AS outcome, file_id
FROM latest
UNION ALL
SELECT text_id, url, label, totalwordscount, {COUNT_LIST}, sentence1st, sentencelast,
       txtcomplexity, 'kept', NULL
FROM articles ANTI JOIN latest USING (text_id)
"""

INFER_FILE_SCHEMA = f"""
WITH {_LINE_CTES}
SELECT file_id, column_no::INT AS column_no, heading,
       CASE WHEN count(cell) = 0 THEN NULL
            WHEN count(cell) = count(try_cast(cell AS BIGINT)) FILTER ({_IS_INTEGER}) THEN 'bigint'
            WHEN bool_and({_IS_DECIMAL}) THEN 'double' ELSE 'string' END AS inferred_type,
       count(cell) AS n_values, count(line_no) - count(cell) AS n_empty
FROM headings LEFT JOIN cells USING (file_id, column_no)
GROUP BY file_id, column_no, heading
"""
