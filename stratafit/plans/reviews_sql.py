"""DuckDB SQL equivalents of the keyword extraction jobs."""

from stratafit.operators.keywords import STOP_WORDS

_KEYWORD_CTES = rf"""
tokens AS (
    SELECT review_id, product_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT DISTINCT ON (review_id) review_id, product_id,
               regexp_extract_all(lower(review_text), '[\p{{L}}\p{{Nd}}]+|[^ \t\r\n]') AS found
        FROM reviews
    )
),
runs AS (
    SELECT *, word IN {STOP_WORDS} OR NOT regexp_matches(word, '[\p{{L}}\p{{Nd}}]') AS breaks,
           count(*) FILTER (breaks) OVER (PARTITION BY review_id ORDER BY place) AS run
    FROM tokens
),
words AS (
    SELECT *, avg(run_length) OVER (PARTITION BY review_id, word) AS word_score
    FROM (
        SELECT *, count(*) OVER (PARTITION BY review_id, run) AS run_length
        FROM runs WHERE NOT breaks
    )
),
phrases AS (
    SELECT review_id, product_id, string_agg(word, ' ' ORDER BY place) AS phrase,
           sum(word_score) AS score
    FROM words GROUP BY review_id, product_id, run
),
keywords AS (
    SELECT *, row_number() OVER (
        PARTITION BY review_id ORDER BY round(score, 9) DESC, phrase
    )::INT AS keyword_rank
    FROM (SELECT DISTINCT ON (review_id, phrase) * FROM phrases)
    QUALIFY keyword_rank <= 5
)
"""

REVIEW_KEYWORDS = f"""
WITH {_KEYWORD_CTES} SELECT review_id, keyword_rank, phrase, score FROM keywords
"""

PRODUCT_KEYWORDS = f"""
WITH {_KEYWORD_CTES}
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY n_reviews DESC, phrase)::INT
           AS keyword_rank,
       phrase, n_reviews, mean_score
FROM (
    SELECT product_id, phrase, count(*) AS n_reviews, avg(score) AS mean_score
    FROM keywords GROUP BY ALL
)
QUALIFY keyword_rank <= 10
"""
