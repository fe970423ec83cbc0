"""DuckDB SQL reference queries for the article jobs.

Constants ending in ``_CTES`` are lists of common table expressions for reuse in other queries.
"""

from stratafit.operators.features import (
    FEATURE_SOURCE_COLUMNS,
    FEATURES,
    MODEL_COUNT_COLUMNS,
)
from stratafit.sources.schemas import COUNT_COLUMNS

COUNT_LIST = f"[{', '.join(COUNT_COLUMNS)}]"
FEATURE_LIST = f"[{', '.join(FEATURES)}]"
SUBJECTIVITY_LABEL_EXPR = (
    "CASE label WHEN 'subjective' THEN 1 WHEN 'objective' THEN 0 END"
)
IS_COMPLETE = " AND ".join(
    ["totalwordscount > 0", *(f"{name} IS NOT NULL" for name in FEATURE_SOURCE_COLUMNS)]
)

ARTICLE_PREVIEW = f"""
SELECT text_id, url, {SUBJECTIVITY_LABEL_EXPR} AS label, totalwordscount, {COUNT_LIST} AS counts,
       sentence1st, sentencelast, txtcomplexity
FROM articles ORDER BY text_id LIMIT 5
"""

ARTICLE_LABELS = f"""
SELECT text_id, {SUBJECTIVITY_LABEL_EXPR} AS subjectivity,
       CASE WHEN isfinite(txtcomplexity) THEN (txtcomplexity > (
           SELECT avg(txtcomplexity) FROM articles WHERE isfinite(txtcomplexity)
       ))::INT END AS complexity
FROM articles
"""

# A class's quota when sampling ``places`` of ``total`` rows. With two classes, the largest
# remainder method rounds to the nearest integer, with halves rounded up for class 0 only.
_CLASS_QUOTA = "(2 * places * class_size + total - target) // (2 * total)"

HOLDOUT_CTES = f"""
targets AS ({ARTICLE_LABELS}),
usable AS (
    SELECT task, text_id, target
    FROM (UNPIVOT targets ON subjectivity, complexity INTO NAME task VALUE target)
    WHERE text_id IN (SELECT text_id FROM articles WHERE {IS_COMPLETE})
),
holdout AS (
    SELECT task, text_id, target, if(place <= {_CLASS_QUOTA}, 'holdout', 'train') AS split
    FROM (
        SELECT *, count(*) OVER (PARTITION BY task) AS total, (total + 4) // 5 AS places,
               count(*) OVER (PARTITION BY task, target) AS class_size,
               row_number() OVER (
                   PARTITION BY task, target ORDER BY md5('42:holdout:' || text_id)
               ) AS place
        FROM usable
    )
),
train AS (
    SELECT task, text_id, target, count(*) OVER (PARTITION BY task) AS total,
           count(*) OVER (PARTITION BY task, target) AS class_size
    FROM holdout WHERE split = 'train'
),
folds AS (
    SELECT task, text_id, target,
           ntile(5) OVER (PARTITION BY task, target ORDER BY md5('42:fold:' || text_id))::INT
               AS fold
    FROM train
),
repeats AS (
    SELECT task, repeat_no::INT AS repeat_no, test_percent::INT AS test_percent, text_id, target,
           if(place <= {_CLASS_QUOTA}, 'test', 'fit') AS side
    FROM (
        SELECT *, (total * test_percent + 99) // 100 AS places,
               row_number() OVER (
                   PARTITION BY task, target, repeat_no, test_percent
                   ORDER BY md5('42:repeat' || repeat_no || ':' || text_id)
               ) AS place
        FROM train, range(1, 6) r(repeat_no), range(10, 55, 5) p(test_percent)
    )
),
samples AS (
    SELECT task, sample_percent, text_id, target
    FROM train, unnest([65, 70, 75, 85]) p(sample_percent)
    QUALIFY row_number() OVER (
        PARTITION BY task, sample_percent ORDER BY md5('42:sample:' || text_id)
    ) <= round_even(total * sample_percent / 100, 0)
)
"""

STRATIFIED_HOLDOUT = f"WITH {HOLDOUT_CTES} FROM holdout"
STRATIFIED_FOLDS = f"WITH {HOLDOUT_CTES} FROM folds"
REPEATED_SPLITS = f"WITH {HOLDOUT_CTES} FROM repeats"
TRAIN_SAMPLE = f"WITH {HOLDOUT_CTES} FROM samples"

_TRAIN_WINDOW = "FILTER (split = 'train') OVER (PARTITION BY task)"

PREPARED_CTES = f"""
{HOLDOUT_CTES},
prepared AS (
    SELECT task, text_id, target, split,
           {", ".join(f"{name} / totalwordscount AS {name}_norm" for name in MODEL_COUNT_COLUMNS)},
           (totalwordscount - avg(totalwordscount) {_TRAIN_WINDOW})
               / coalesce(nullif(stddev_pop(totalwordscount) {_TRAIN_WINDOW}, 0), 1)
               AS totalwordscount_norm,
           sentence1st::DOUBLE AS sentence1st, sentencelast::DOUBLE AS sentencelast
    FROM holdout JOIN articles USING (text_id)
)
"""

PREPARE_FEATURES = f"WITH {PREPARED_CTES} FROM prepared"


def _build_scaling_query(center_expr: str, scale_expr: str) -> str:
    template = (
        f"({{x}} - {center_expr}) / coalesce(nullif({scale_expr}, 0), 1) AS {{x}}"
    )
    columns = ", ".join(template.format(x=name) for name in FEATURES)
    return f"WITH {PREPARED_CTES} SELECT task, text_id, target, split, {columns} FROM prepared"


STANDARDIZE_FEATURES = _build_scaling_query(
    f"avg({{x}}) {_TRAIN_WINDOW}", f"stddev_pop({{x}}) {_TRAIN_WINDOW}"
)
MINMAX_SCALE_FEATURES = _build_scaling_query(
    f"min({{x}}) {_TRAIN_WINDOW}",
    f"max({{x}}) {_TRAIN_WINDOW} - min({{x}}) {_TRAIN_WINDOW}",
)
MAXABS_SCALE_FEATURES = _build_scaling_query("0", f"max(abs({{x}})) {_TRAIN_WINDOW}")

CLASS_PROFILE_REPORT = f"""
WITH {HOLDOUT_CTES},
rates AS (
    SELECT target, txtcomplexity, totalwordscount::DOUBLE AS totalwordscount,
           {", ".join(f"{name} / totalwordscount AS {name}_norm" for name in COUNT_COLUMNS)}
    FROM train JOIN articles USING (text_id) WHERE task = 'subjectivity'
),
cells AS (
    FROM (UNPIVOT rates ON COLUMNS(* EXCLUDE target) INTO NAME feature VALUE x) WHERE isfinite(x)
),
boxes AS (
    SELECT feature, target, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM cells GROUP BY ALL
)
SELECT feature, target, count(*) AS n, q1, median, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-12 AND q3 + 1.5 * (q3 - q1) + 1e-12 AS inside
    FROM cells JOIN boxes USING (feature, target)
)
GROUP BY ALL
"""
