"""DuckDB SQL equivalents of the k-nearest-neighbor jobs, using brute-force pairwise distances."""

from stratafit.plans.articles_sql import FEATURE_LIST, PREPARED_CTES
from stratafit.plans.score_logs_sql import build_auc_query

VECTOR_CTES = f"""
{PREPARED_CTES},
vectors AS (
    SELECT task, text_id, target, split, {FEATURE_LIST} AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM prepared
)
"""

_FINAL_PARAMS = """
SELECT * FROM (VALUES ('subjectivity', 20), ('complexity', 25)) t(task, k),
              (VALUES ('distance', 'cosine')) u(weights, metric)
"""
_WEIGHTS_AND_METRICS = "unnest(['uniform', 'distance']) w(weights), unnest(['cosine', 'euclidean']) m(metric)"
_PARAM_GRID = f"""
SELECT task, k::INT AS k, weights, metric
FROM unnest(['subjectivity', 'complexity']) t(task),
     unnest(range(5, 55, 5) || range(60, 110, 10)) n(k), {_WEIGHTS_AND_METRICS}
"""
_K20_PARAMS = f"SELECT 'subjectivity' AS task, 20 AS k, * FROM {_WEIGHTS_AND_METRICS}"

# Each query below marks rows as train (`fitted`) or test, per task and split ID (`part`).
_HOLDOUT_SPLIT = (
    "SELECT task, 0 AS part, text_id, split = 'train' AS fitted FROM holdout"
)
_FOLD_SPLITS = """
SELECT task, part, text_id, fold <> part AS fitted
FROM folds JOIN (SELECT DISTINCT task, fold AS part FROM folds) USING (task)
"""
_REPEAT_SPLITS = """
SELECT task, 10 * test_percent + repeat_no AS part, text_id, side = 'fit' AS fitted FROM repeats
"""
_SAMPLE_SPLITS = """
SELECT task, 0 AS part, text_id, true AS fitted FROM samples
WHERE sample_percent = if(task = 'subjectivity', 70, 85)
UNION ALL
SELECT task, 0, text_id, false FROM holdout WHERE split = 'holdout'
"""


def _build_neighbors_query(splits_sql: str, params_sql: str) -> str:
    return f"""
    WITH sides AS ({splits_sql}),
    pairs AS MATERIALIZED (
        SELECT a.task, metric, a.text_id, a.target, b.text_id AS neighbor_id, b.target AS vote,
               round(CASE WHEN metric = 'euclidean' THEN list_distance(a.v, b.v)
                          WHEN a.norm = 0 OR b.norm = 0 THEN 1
                          ELSE least(greatest(1 - list_cosine_similarity(a.v, b.v), 0), 2)
                     END, 12) AS distance, most
        FROM vectors a JOIN vectors b ON a.task = b.task AND b.split = 'train'
        JOIN (SELECT task, metric, max(k) AS most FROM ({params_sql}) GROUP BY ALL) s
          ON s.task = a.task
    ),
    nearest AS (
        SELECT p.task, part, metric, p.text_id, target,
               min(struct_pack(distance, neighbor_id, vote), most) AS found
        FROM pairs p JOIN sides s ON s.task = p.task AND s.text_id = neighbor_id AND fitted
        GROUP BY ALL
    )
    SELECT task, part, fitted, metric, text_id, target,
           generate_subscripts(found, 1)::INT AS neighbor_rank, unnest(found, recursive := true)
    FROM nearest JOIN sides USING (task, part, text_id)
    """


def _build_scores_query(splits_sql: str, params_sql: str) -> str:
    return f"""
    SELECT task, part, fitted, k, weights, metric, text_id, target,
           round(CASE WHEN weights = 'uniform' THEN avg(vote)
                      WHEN min(distance) = 0 THEN avg(vote) FILTER (distance = 0)
                      ELSE sum(vote / distance) / sum(1 / distance) END, 12) AS score
    FROM ({_build_neighbors_query(splits_sql, params_sql)}) JOIN ({params_sql}) USING (task, metric)
    WHERE neighbor_rank <= k
    GROUP BY task, part, fitted, k, weights, metric, text_id, target
    """


def _build_evaluation_query(splits_sql: str, params_sql: str) -> str:
    trial_keys = "task, part, k, weights, metric"
    return f"""
    WITH scores AS MATERIALIZED ({_build_scores_query(splits_sql, params_sql)})
    SELECT {trial_keys}, count(*) FILTER (fitted) AS n_fit, count(*) FILTER (NOT fitted) AS n_test,
           max(auc) FILTER (fitted) AS train_auc, max(auc) FILTER (NOT fitted) AS test_auc,
           count(*) FILTER (NOT fitted AND target = 0 AND score <= 0.5) AS tn,
           count(*) FILTER (NOT fitted AND target = 0 AND score > 0.5) AS fp,
           count(*) FILTER (NOT fitted AND target = 1 AND score <= 0.5) AS fn,
           count(*) FILTER (NOT fitted AND target = 1 AND score > 0.5) AS tp
    FROM scores JOIN ({build_auc_query("scores", f"{trial_keys}, fitted", "target")}) USING ({trial_keys}, fitted)
    GROUP BY ALL
    """


def _build_mean_aggregates(count_alias: str) -> str:
    non_null_filter = "FILTER (j.train_auc + j.test_auc IS NOT NULL)"
    return f"""(count(*) {non_null_filter})::INT AS {count_alias},
        avg(j.train_auc) {non_null_filter} AS train_auc, avg(j.test_auc) {non_null_filter} AS test_auc"""


_GRID_MEANS = f"""
SELECT task, k, weights, metric, {_build_mean_aggregates("n_folds")} FROM ({_build_evaluation_query(_FOLD_SPLITS, _PARAM_GRID)}) j GROUP BY ALL
"""

KNN_JOIN = f"""
WITH {VECTOR_CTES}
SELECT metric, text_id, neighbor_rank, neighbor_id, distance
FROM ({_build_neighbors_query(_HOLDOUT_SPLIT, _K20_PARAMS)}) WHERE NOT fitted
"""

KNN_CLASSIFY = f"""
WITH {VECTOR_CTES}
SELECT metric, weights, text_id, target, score, (score > 0.5)::INT AS prediction
FROM ({_build_scores_query(_HOLDOUT_SPLIT, _K20_PARAMS)}) WHERE NOT fitted
"""

KNN_HOLDOUT_REPORT = f"""
WITH {VECTOR_CTES}
SELECT task, k, n_fit, n_test AS n_holdout, train_auc, test_auc AS holdout_auc, tn, fp, fn, tp
FROM ({_build_evaluation_query(_SAMPLE_SPLITS, _FINAL_PARAMS)})
"""

KNN_CROSS_VALIDATION = f"""
WITH {VECTOR_CTES}
SELECT task, part AS fold, 'Fold #' || part AS fold_label, n_fit, n_test, train_auc, test_auc
FROM ({_build_evaluation_query(_FOLD_SPLITS, _FINAL_PARAMS)})
"""

KNN_GRID_SEARCH = f"WITH {VECTOR_CTES} {_GRID_MEANS}"

KNN_LEARNING_CURVE = f"""
WITH {VECTOR_CTES}
SELECT task, part // 10 AS test_percent, n_fit, n_test, {_build_mean_aggregates("n_splits")}
FROM ({_build_evaluation_query(_REPEAT_SPLITS, _FINAL_PARAMS)}) j GROUP BY ALL
"""

KNN_TUNE_AND_REPORT = f"""
WITH {VECTOR_CTES},
best AS MATERIALIZED (
    SELECT task, k, weights, metric, test_auc AS cv_auc FROM ({_GRID_MEANS})
    WHERE test_auc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY task ORDER BY round(test_auc, 9) DESC, k, weights, metric
    ) = 1
)
SELECT best.*, test_auc AS holdout_auc, tn, fp, fn, tp
FROM best JOIN ({_build_evaluation_query(_HOLDOUT_SPLIT, "FROM best")}) USING (task)
"""
