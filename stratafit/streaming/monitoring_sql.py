"""DuckDB reference queries for the final output of the monitoring streams."""

from stratafit.plans.experiment_logs_sql import (
    SWEEP_RESULTS_SUBQUERY,
    HYPERPARAMETER_COLUMNS,
)
from stratafit.plans.score_logs_sql import IS_VALID_SCORE

DAILY_CONFUSION = f"""
SELECT model_id, scored_at::DATE AS score_date,
       count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
       count(*) FILTER (label = 0 AND score > 0.5) AS fp,
       count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (label = 1 AND score > 0.5) AS tp, (tn + tp) / count(*) AS accuracy
FROM (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE side = 'test' AND {IS_VALID_SCORE})
GROUP BY model_id, score_date
"""

SWEEP_LEADERS = f"""
WITH latest AS (
    FROM {SWEEP_RESULTS_SUBQUERY} WHERE isfinite(test_score)
    QUALIFY row_number() OVER (
        PARTITION BY sweep_id, {HYPERPARAMETER_COLUMNS}, fold ORDER BY finished_at DESC, result_id DESC
    ) = 1
),
settings AS (
    SELECT sweep_id, min(result_id) AS result_id, count(*) AS n_folds,
           avg(test_score) AS test_score
    FROM latest GROUP BY sweep_id, {HYPERPARAMETER_COLUMNS}
)
SELECT sweep_id, count(*) OVER (PARTITION BY sweep_id) AS n_settings, result_id, n_folds, test_score
FROM settings
QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY round(test_score, 9) DESC, result_id) = 1
"""
