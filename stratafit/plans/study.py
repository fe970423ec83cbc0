"""The whole supervised study: five classifier families on both tasks, in one report."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stratafit.execution import (
    run_concurrently,
    new_scratch_path,
    ensure_min_partitions,
)
from stratafit.learners.boosting import learn_boosted
from stratafit.learners.knn import learn_neighbors
from stratafit.learners.mlp import learn_networks
from stratafit.learners.selection import get_test_predictions, build_holdout_report
from stratafit.learners.svm import learn_machines
from stratafit.learners.tree_growth import learn_pruned_trees
from stratafit.learners.trials import Fits, Learner
from stratafit.operators.features import assemble_features, prepare_articles
from stratafit.plans import boosting, mlp, neighbors, svm, trees
from stratafit.plans.articles import PREPARED_EXAMPLES
from stratafit.plans.experiments import FinalModel, fit_final_models
from stratafit.sources.tables import read_table, write_csv, write_if_absent, write_table

Job = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Family:
    """A learner, its final models, the jobs that tuned them, and its way of scoring if special."""

    name: str
    learner: Learner
    final_models: Sequence[FinalModel]
    sweeps: Sequence[Job]
    calibrated: Callable[[DataFrame, Fits], DataFrame] | None = None


FAMILIES = (
    Family(
        "tree",
        learn_pruned_trees,
        trees.FINAL_MODELS,
        (
            trees.tree_cross_validation,
            trees.tree_pruning_sweep,
            trees.tree_learning_curve,
        ),
    ),
    Family(
        "mlp",
        learn_networks,
        mlp.FINAL_MODELS,
        (mlp.mlp_architecture_sweep, mlp.mlp_patience_sweep, mlp.mlp_learning_curve),
    ),
    Family(
        "boosting",
        learn_boosted,
        boosting.FINAL_MODELS,
        (
            boosting.boosting_multi_metric_search,
            boosting.boosting_stage_rate_sweep,
            boosting.boosting_early_stop_sweep,
            boosting.boosting_pruning_sweep,
            boosting.boosting_learning_curve,
        ),
    ),
    Family(
        "svm",
        learn_machines,
        svm.FINAL_MODELS,
        (
            svm.svm_poly_grid,
            svm.svm_sigmoid_sweep,
            svm.svm_rbf_cross_validation,
            svm.svm_learning_curve,
        ),
        calibrated=svm.calibrated_scores,
    ),
    Family(
        "knn",
        learn_neighbors,
        neighbors.FINAL_MODELS,
        (neighbors.knn_grid_search, neighbors.knn_learning_curve),
    ),
)


def supervised_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_sweeps: bool = False,
) -> DataFrame:
    """Fit and judge the final model of every family and task, from raw articles to one report.

    Writes the ``rejected`` articles, each family's ``holdout_scores`` and the ``report`` as header
    CSV. ``with_sweeps`` also writes each family's ``sweeps`` and learning curve. All of them read
    the ``prepared_examples``, which are written first. A later call with the same ``output_dir``
    skips whatever has finished.
    """
    output_dir = output_dir or new_scratch_path(spark, "supervised_study")

    def prepare_once() -> DataFrame:
        prepared = prepare_articles(read_table(spark, data_dir, "articles"))
        write_table(prepared.rejected, f"{output_dir}/rejected")
        return ensure_min_partitions(assemble_features(prepared.rows))

    examples = write_if_absent(spark, f"{output_dir}/{PREPARED_EXAMPLES}", prepare_once)

    def study(family: Family) -> DataFrame:
        folder = f"{output_dir}/{family.name}"
        for sweep in family.sweeps if with_sweeps else ():
            _run_sweep(sweep, spark, output_dir, f"{folder}/sweeps/{sweep.__name__}")
        return write_if_absent(
            spark, f"{folder}/report", partial(_judge, family, examples, folder)
        )

    report = reduce(DataFrame.unionByName, run_concurrently(study, FAMILIES))
    ordered = report.repartition(1).sortWithinPartitions("task", "family")
    return write_csv(ordered, f"{output_dir}/report")


def _run_sweep(sweep: Job, spark: SparkSession, data_dir: str, folder: str) -> None:
    options = (
        {"output_dir": folder}
        if "output_dir" in inspect.signature(sweep).parameters
        else {}
    )
    write_if_absent(
        spark, f"{folder}/result", partial(sweep, spark, data_dir, **options)
    )


def _judge(family: Family, examples: DataFrame, folder: str) -> DataFrame:
    fits = fit_final_models(family.learner, examples, family.final_models)
    scores = (
        family.calibrated(examples, fits)
        if family.calibrated
        else get_test_predictions(fits, {})
    )
    write_table(scores, f"{folder}/holdout_scores")
    report = build_holdout_report(fits, {})
    return report.select("task", lit(family.name).alias("family"), *report.columns[1:])
