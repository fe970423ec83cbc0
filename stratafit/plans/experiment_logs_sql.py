"""DuckDB SQL reference queries for the experiment log jobs."""


def _nan_to_null(column: str) -> str:
    return f"if(isnan({column}), NULL, {column})"


HYPERPARAMETER_COLUMNS = (
    "ccp_alpha, layers, n_estimators, degree, coef, k, weights, distance"
)
SWEEP_RESULTS_SUBQUERY = """(
    SELECT *, CASE WHEN layer_sizes IS NOT NULL
                   THEN coalesce(array_to_string(layer_sizes, '|'), '') END AS layers
    FROM fold_scores
)"""

MEAN_FOLD_SCORES = f"""
SELECT sweep_id, {HYPERPARAMETER_COLUMNS}, count(*) AS n_rows,
       avg(train_score) FILTER (isfinite(train_score)) AS train_score,
       avg(test_score) FILTER (isfinite(test_score)) AS test_score
FROM {SWEEP_RESULTS_SUBQUERY} GROUP BY ALL
"""

BEST_ALPHA_PER_FOLD = """
SELECT sweep_id, fold, 'Fold #' || fold AS fold_label, ccp_alpha, test_score,
       count(DISTINCT ccp_alpha) OVER (PARTITION BY sweep_id, fold) AS n_alphas
FROM fold_scores WHERE isfinite(ccp_alpha) AND isfinite(test_score)
QUALIFY row_number() OVER (PARTITION BY sweep_id, fold ORDER BY test_score DESC, ccp_alpha) = 1
"""

GRID_RESULTS_REPORT = f"""
WITH results AS (
    SELECT DISTINCT search_id, {_nan_to_null("param_learning_rate")} AS l_rate,
           {_nan_to_null("param_subsample")} AS ss, param_n_estimators AS n_est,
           {_nan_to_null("mean_train_roc")} AS train, {_nan_to_null("mean_test_roc")} AS test
    FROM grid_results
)
SELECT search_id, l_rate, ss, n_est, unnest(['mean_train_ROC', 'mean_test_ROC']) AS metric,
       unnest([train, test]) AS score
FROM results WHERE l_rate IS NOT NULL
"""

SEARCH_TRACE_REPORT = f"""
SELECT run_id, (place - 1)::INT AS iteration, study_id, problem, algorithm, setting,
       {_nan_to_null("run_time")} AS run_time, {_nan_to_null("point.fitness")} AS fitness,
       {_nan_to_null("point.evaluations")} AS evaluations
FROM (SELECT *, unnest(curve) AS point, generate_subscripts(curve, 1) AS place FROM search_runs)
"""

LOSS_CURVES = f"""
SELECT run_id, iteration, study_id, algorithm, if(algorithm = 'GD', -fitness, fitness) AS loss
FROM ({SEARCH_TRACE_REPORT})
WHERE problem = 'network'
  AND (algorithm IN ('GD', 'SA', 'GA') OR (algorithm = 'RHC' AND setting = '0'))
"""

SEARCH_RUN_SUMMARY = f"""
SELECT problem, algorithm, setting, count(*) AS n_runs, max(fitness) AS top_fitness,
       avg(fitness) AS mean_fitness, avg(iteration) AS mean_iteration,
       avg(evaluations) FILTER (isfinite(evaluations)) AS mean_evaluations,
       avg(run_time) FILTER (isfinite(run_time)) AS mean_run_time
FROM (
    FROM ({SEARCH_TRACE_REPORT}) WHERE problem <> 'network' AND isfinite(fitness)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fitness DESC, iteration) = 1
)
GROUP BY ALL
"""
