"""Inference, evaluation and fine-tuning jobs for neural networks and trees stored as tables."""

from __future__ import annotations

from dataclasses import astuple, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, row_number

from stratafit.execution import (
    new_scratch_path,
    create_local_df,
    materialize,
    ensure_min_partitions,
)
from stratafit.functions.columns import (
    RANKING_DECIMALS,
    round_for_ranking,
    predicted_class,
)
from stratafit.learners import stored
from stratafit.learners.pruning import pruning_steps
from stratafit.learners.selection import compute_accuracies
from stratafit.learners.trials import build_example_blocks
from stratafit.learners.weight_search import N_ITERATIONS, descend
from stratafit.operators import features, metrics, splits
from stratafit.operators.features import SUBJECTIVITY
from stratafit.sources.schemas import TABLE_SCHEMAS, to_ddl
from stratafit.sources.tables import read_table, write_table


def stored_network_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored network's score and predicted class for every complete article."""
    return stored.score_networks(
        _load_complete_vectors(spark, data_dir), _load_networks(spark, data_dir)
    )


def network_population_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored networks by log loss on all labelled articles."""
    scores = stored.score_networks(
        _load_labelled_vectors(spark, data_dir), _load_networks(spark, data_dir)
    )
    metrics_df = (
        scores.withColumnRenamed("target", "label")
        .groupBy("network_id")
        .agg(
            count("*").alias("n"),
            metrics.mean_log_loss().alias("loss"),
            metrics.accuracy().alias("accuracy"),
        )
    )
    # An unpartitioned window is safe: one row per network, and the count was checked on load.
    loss_window = Window.orderBy(round_for_ranking("loss"), "network_id")
    return metrics_df.withColumn("loss_rank", row_number().over(loss_window))


def network_gradient_descent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train each stored network for 1,000 more gradient descent steps and return its loss curve.

    The last row of each curve includes the holdout accuracy. Writes the trained ``networks``.
    """
    output_dir = output_dir or new_scratch_path(spark, "network_gradient_descent")
    split_df = splits.stratified_holdout(
        _filter_valid_articles(read_table(spark, data_dir, "articles"))
    )
    examples = materialize(
        features.build_raw_vectors(split_df, "task", "text_id", "target", "split")
    )
    train = splits.holdout_split(splits.filter_train_rows(examples))
    networks = _load_networks(spark, data_dir) if train.n_rows else []
    with build_example_blocks(train) as blocks:
        results = descend(
            blocks, [(net.scaling, np.array(net.weights)) for net in networks]
        )
    trained_networks = [
        replace(net, weights=result.weights.tolist())
        for net, result in zip(networks, results)
    ]
    networks_df = create_local_df(
        spark, map(astuple, trained_networks), to_ddl(TABLE_SCHEMAS["networks"])
    )
    write_table(networks_df, f"{output_dir}/networks")
    models = {net.network_id: net.model for net in trained_networks}
    accuracies = compute_accuracies(splits.filter_holdout_rows(examples), models)
    curve_rows = [
        (
            net.network_id,
            step,
            loss,
            accuracies[net.network_id] if step == N_ITERATIONS else None,
        )
        for net, result in zip(networks, results)
        for step, loss in enumerate(result.losses)
    ]
    schema = "network_id bigint, iteration int, loss double, holdout_accuracy double"
    return create_local_df(spark, curve_rows, schema)


def stored_tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored tree's leaf, score and predicted class for every complete article."""
    trees = stored.load_trees(read_table(spark, data_dir, "tree_nodes"))
    leaves = stored.predict_leaves(
        _load_complete_vectors(spark, data_dir), trees, "text_id"
    )
    return leaves.withColumn("prediction", predicted_class("score"))


def stored_tree_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored tree's pruning path, with the AUC per step on all labelled articles."""
    trees = stored.load_trees(read_table(spark, data_dir, "tree_nodes"))
    nodes = stored.evaluate_nodes(_load_labelled_vectors(spark, data_dir), trees)
    steps = pruning_steps(nodes, RANKING_DECIMALS).drop("train_auc")
    return steps.withColumnsRenamed({"trial": "tree_id", "test_auc": "auc"})


def _load_networks(spark: SparkSession, data_dir: str) -> list[stored.StoredNetwork]:
    return stored.load_networks(read_table(spark, data_dir, "networks"))


def _load_complete_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = ensure_min_partitions(read_table(spark, data_dir, "articles"))
    return features.build_raw_vectors(
        articles.filter(features.is_complete()), "text_id"
    )


def _load_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_raw_vectors(
        _filter_valid_articles(
            ensure_min_partitions(read_table(spark, data_dir, "articles"))
        ),
        "target",
    )


def _filter_valid_articles(articles: DataFrame) -> DataFrame:
    return features.filter_valid_rows(features.with_targets(articles, [SUBJECTIVITY]))
