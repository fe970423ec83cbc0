"""DuckDB SQL equivalent of the job that ranks features by the Gini gain of their best split."""

from stratafit.operators.features import FEATURES
from stratafit.plans.articles_sql import FEATURE_LIST, PREPARED_CTES

FEATURE_SPLIT_RANKING = f"""
WITH {PREPARED_CTES},
cells AS (
    SELECT task, tested.fold, p.target, unnest({FEATURE_LIST}) AS value,
           unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS place
    FROM prepared p JOIN folds own USING (task, text_id)
    JOIN (SELECT DISTINCT task, fold FROM folds) tested USING (task)
    WHERE own.fold <> tested.fold
),
counts AS (
    SELECT task, fold, feature, place, value, count(*) AS n, sum(target) AS pos
    FROM cells GROUP BY ALL
),
cuts AS (
    SELECT task, fold, feature, place, (value + lead(value) OVER rising) / 2 AS threshold,
           (sum(n) OVER rising)::BIGINT AS n_left, (sum(n) OVER whole)::BIGINT - n_left AS n_right,
           sum(pos) OVER whole / (n_left + n_right) AS p, sum(pos) OVER rising / n_left AS p_left,
           (sum(pos) OVER whole - sum(pos) OVER rising) / n_right AS p_right
    FROM counts WINDOW whole AS (PARTITION BY task, fold, feature), rising AS (whole ORDER BY value)
),
best AS (
    SELECT *, 2 * p * (1 - p) - 2 * (
        n_left * p_left * (1 - p_left) + n_right * p_right * (1 - p_right)
    ) / (n_left + n_right) AS gain
    FROM cuts WHERE n_right > 0
    QUALIFY rank() OVER (PARTITION BY task, fold, feature ORDER BY -round(gain, 12), threshold) = 1
)
SELECT task, fold, feature, threshold, gain, n_left, n_right,
       rank() OVER (PARTITION BY task, fold ORDER BY -round(gain, 12), place)::INT AS feature_rank
FROM best
"""
