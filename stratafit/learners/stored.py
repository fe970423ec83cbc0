"""Load and apply pretrained neural networks and decision trees stored as tables.

Both take the article features with the word total unscaled. The tables hold model parameters and do
not grow with the number of articles, so they are collected after a size check and sent to every
task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from stratafit.execution import collect_bounded
from stratafit.functions.arrays import to_matrix
from stratafit.functions.columns import predicted_class
from stratafit.learners.network import Architecture, InputScaling, Network
from stratafit.learners.tree import LEAF, Tree
from stratafit.learners.tree_growth import NODES_SCHEMA, node_table
from stratafit.learners.trials import predict
from stratafit.operators.features import FEATURE_SOURCE_COLUMNS, WORD_TOTAL_COLUMN

MAX_STORED_WEIGHTS = 10_000_000
MAX_STORED_NODES = 1_000_000


@dataclass(frozen=True)
class StoredNetwork:
    """A row of the network table: the weights and the scaling parameters for the word total."""

    network_id: int
    activation: str
    layer_sizes: Sequence[int]
    word_center: float
    word_spread: float
    weights: Sequence[float]

    @property
    def scaling(self) -> InputScaling:
        is_word_total = np.array(FEATURE_SOURCE_COLUMNS) == WORD_TOTAL_COLUMN
        return InputScaling(
            Architecture(
                len(FEATURE_SOURCE_COLUMNS), tuple(self.layer_sizes), self.activation
            ),
            np.where(is_word_total, self.word_center, 0.0),
            np.where(is_word_total, self.word_spread, 1.0),
        )

    @property
    def model(self) -> Network:
        return Network(
            self.scaling.architecture, self.scaling.fold(np.array(self.weights))
        )


def load_networks(networks_df: DataFrame) -> list[StoredNetwork]:
    """Collect the stored networks, validating their total size and each one's weight count."""
    (n_weights,) = networks_df.selectExpr("nvl(sum(size(weights)), 0)").first()
    if n_weights > MAX_STORED_WEIGHTS:
        raise ValueError(
            f"More than {MAX_STORED_WEIGHTS} weights; handle them in several runs."
        )
    networks = [StoredNetwork(**row.asDict()) for row in networks_df.collect()]
    for network in networks:
        if len(network.weights) != network.scaling.architecture.n_weights:
            raise ValueError(
                f"The weights of network {network.network_id} do not fit its layers."
            )
    return networks


def score_networks(df: DataFrame, networks: Sequence[StoredNetwork]) -> DataFrame:
    """Score each row with each network, adding ``network_id``, ``score`` and ``prediction``."""
    models = {network.network_id: network.model for network in networks}
    return predict(df, models, "network_id").withColumn(
        "prediction", predicted_class("score")
    )


@dataclass(frozen=True)
class StoredTree:
    tree: Tree
    node_ids: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Row]) -> StoredTree:
        """Build a tree from its node rows.

        In a malformed tree, a node with an incomplete split is treated as a leaf. If several nodes
        have no parent, the one with the most samples becomes the root.
        """
        unvisited = {row.node_id: row for row in rows}
        child_ids = {
            child_id for row in rows for child_id in (row.left_id, row.right_id)
        }
        root = min(
            rows, key=lambda r: (r.node_id in child_ids, -r.n_neg - r.n_pos, r.node_id)
        )
        bfs_order, splits = [unvisited.pop(root.node_id)], []
        for row in bfs_order:
            has_children = len({row.left_id, row.right_id} & unvisited.keys()) == 2
            if (
                has_children
                and row.feature in FEATURE_SOURCE_COLUMNS
                and row.threshold is not None
            ):
                splits.append(
                    (
                        FEATURE_SOURCE_COLUMNS.index(row.feature),
                        row.threshold,
                        len(bfs_order),
                    )
                )
                bfs_order += [unvisited.pop(row.left_id), unvisited.pop(row.right_id)]
            else:
                splits.append((0, 0.0, LEAF))
        counts = np.array([(row.n_neg, row.n_pos) for row in bfs_order])
        return cls(
            Tree(*map(np.array, zip(*splits)), counts),
            np.array([r.node_id for r in bfs_order]),
        )


def load_trees(nodes_df: DataFrame) -> dict[int, StoredTree]:
    rows_by_tree = defaultdict(list)
    for row in collect_bounded(nodes_df, MAX_STORED_NODES, "tree nodes"):
        rows_by_tree[row.tree_id].append(row)
    return {tree_id: StoredTree.of(rows) for tree_id, rows in rows_by_tree.items()}


def predict_leaves(
    df: DataFrame, trees: Mapping[int, StoredTree], keep_col: str
) -> DataFrame:
    """Return ``tree_id``, the ``keep_col`` column, ``leaf_id`` and ``score`` per tree and row."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"]).T
            for tree_id, stored_tree in trees.items():
                leaves = stored_tree.tree.leaves_of(features)
                leaf_columns = [
                    stored_tree.node_ids[leaves],
                    stored_tree.tree.shares[leaves],
                ]
                columns = [np.full(len(batch), tree_id), batch[keep_col], *leaf_columns]
                yield pa.record_batch(
                    columns, ["tree_id", keep_col, "leaf_id", "score"]
                )

    dtype = dict(df.dtypes)[keep_col]
    return df.mapInArrow(
        predict_batches,
        f"tree_id bigint, {keep_col} {dtype}, leaf_id bigint, score double",
    )


def evaluate_nodes(test_df: DataFrame, trees: Mapping[int, StoredTree]) -> DataFrame:
    """Return the trees' nodes with their pruning alphas and their class counts on ``test_df``."""
    counts_df = (
        predict_leaves(test_df, trees, "target").groupBy("leaf_id", "target").count()
    )
    counts = {(leaf_id, target): n for leaf_id, target, n in counts_df.collect()}
    tables = []
    for tree_id, stored_tree in trees.items():
        leaf_counts = [
            [counts.get((node_id, label), 0) for label in (0, 1)]
            for node_id in stored_tree.node_ids
        ]
        test_counts = stored_tree.tree.rolled_up(np.array(leaf_counts))
        alphas = stored_tree.tree.collapse_alphas()
        tables.append(
            node_table(
                stored_tree.tree, tree_id, 0, stored_tree.node_ids, test_counts, alphas
            )
        )
    return test_df.sparkSession.createDataFrame(
        tables and pa.concat_tables(tables), NODES_SCHEMA
    )
