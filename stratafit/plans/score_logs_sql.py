"""DuckDB SQL equivalents of the score log jobs."""


def build_auc_query(source: str, group_keys: str, label_col: str = "label") -> str:
    """Build a query for ``n_pos``, ``n_neg`` and ``auc`` per group, using the rank-sum formula."""
    return f"""
    SELECT {group_keys}, count(*) FILTER ({label_col} = 1) AS n_pos, count(*) FILTER ({label_col} = 0) AS n_neg,
           (sum(mid_rank) FILTER ({label_col} = 1) - n_pos * (n_pos + 1) / 2)
               / nullif(n_pos * n_neg, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
        FROM {source}
    )
    GROUP BY {group_keys}
    """


# Parquet statistics exclude NaN, so DuckDB may skip a range check that only NaN would fail.
IS_VALID_SCORE = "label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)"
_VALID_SCORES = f"(FROM model_scores WHERE {IS_VALID_SCORE})"
_TEST_PREDICTIONS = f"(SELECT *, (score > 0.5)::INT AS predicted FROM {_VALID_SCORES} WHERE side = 'test')"

ROC_AUC = build_auc_query(_VALID_SCORES, "model_id, fold, side")

ACCURACY_AND_BRIER = f"""
SELECT model_id, fold, side, count(*) AS n, avg(((score > 0.5)::INT = label)::INT) AS accuracy,
       avg((score - label) ** 2) AS brier
FROM {_VALID_SCORES} GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT model_id, truth AS label, prediction,
       count(*) FILTER (t.label = truth AND predicted = prediction) AS n
FROM {_TEST_PREDICTIONS} t, unnest([0, 1]) a(truth), unnest([0, 1]) b(prediction)
GROUP BY model_id, truth, prediction
"""

CLASSIFICATION_REPORT = f"""
SELECT model_id, class AS label, support, n_predicted,
       coalesce(hits / nullif(n_predicted, 0), 0) AS precision_score,
       coalesce(hits / nullif(support, 0), 0) AS recall_score,
       coalesce(2 * hits / nullif(support + n_predicted, 0), 0) AS f1_score
FROM (
    SELECT model_id, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (predicted = class) AS n_predicted,
           count(*) FILTER (label = class AND predicted = class) AS hits
    FROM {_TEST_PREDICTIONS}, unnest([0, 1]) c(class) GROUP BY ALL
)
"""

_THRESHOLD_COUNTS = f"""(
    SELECT DISTINCT model_id, score AS threshold,
           count(*) FILTER (label = 1) OVER from_top AS tp,
           count(*) FILTER (label = 0) OVER from_top AS fp,
           count(*) FILTER (label = 1) OVER (PARTITION BY model_id) AS n_pos,
           count(*) FILTER (label = 0) OVER (PARTITION BY model_id) AS n_neg
    FROM {_TEST_PREDICTIONS} WINDOW from_top AS (PARTITION BY model_id ORDER BY score DESC)
)"""

ROC_CURVE = f"""
SELECT model_id, threshold, tp, fp, tp / nullif(n_pos, 0) AS tpr, fp / nullif(n_neg, 0) AS fpr
FROM {_THRESHOLD_COUNTS}
"""

PR_CURVE = f"""
SELECT model_id, threshold, tp + fp AS n_flagged, tp / (tp + fp) AS precision_score,
       tp / nullif(n_pos, 0) AS recall_score
FROM {_THRESHOLD_COUNTS}
"""

DET_CURVE = f"""
SELECT model_id, threshold, fp / n_neg AS fpr, 1 - tp / n_pos AS fnr
FROM {_THRESHOLD_COUNTS} WHERE n_pos > 0 AND n_neg > 0
"""

MODEL_LEADERBOARD = f"""
WITH latest AS (
    FROM model_scores
    QUALIFY row_number() OVER (
        PARTITION BY model_id, fold, side, text_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
),
aucs AS ({build_auc_query(f"(FROM latest WHERE {IS_VALID_SCORE})", "model_id, fold, side")})
SELECT model_id, count(*)::INT AS n_folds, avg(a.auc) AS train_auc, avg(b.auc) AS test_auc,
       min(b.auc) AS worst_test_auc,
       row_number() OVER (ORDER BY round(avg(b.auc), 9) DESC, model_id) AS model_rank
FROM aucs a JOIN aucs b USING (model_id, fold)
WHERE a.side = 'train' AND b.side = 'test' AND a.auc IS NOT NULL AND b.auc IS NOT NULL
GROUP BY model_id
"""
