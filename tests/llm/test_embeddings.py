from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from stratafit.llm.embeddings import (
    CosineJoin,
    cluster_embeddings,
    estimate_link_recall,
)
from stratafit.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.corpora import reference_connected_components, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_clustering_has_high_recall_without_false_positives(spark):
    rng = np.random.default_rng(0)
    cluster_ids = np.concatenate([np.zeros(400, int), rng.integers(1, 200, 800)])
    vectors = normalize_rows(rng.normal(size=(200, 16)))[cluster_ids] + rng.normal(
        0, 0.035, (1200, 16)
    )
    vectors[:50], labels = vectors[0], rng.integers(2, size=1200)
    df = table(
        spark, zip(range(1200), (vectors * 3).tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    join = CosineJoin(cell_vectors=4, lane_vectors=100)
    clusters_df = cluster_embeddings(df, join).cache()
    actual = clusters_df.toPandas().sort_values("vec_id")

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    degrees = adjacency.sum(axis=1) - 1
    roots = reference_connected_components(range(1200), np.argwhere(adjacency))
    assert (
        actual.n_links <= degrees
    ).all() and actual.n_links.sum() > 0.99 * degrees.sum()
    assert (actual.component_id == actual.vec_id.map(roots)).mean() > 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()
    recall = estimate_link_recall(
        df, clusters_df, col("vec_id") % 50 == 0, replace(join, lane_vectors=12)
    )
    assert recall == pytest.approx(actual.n_links[::50].sum() / degrees[::50].sum())


def test_invalid_and_unmatched_vectors_remain_singletons(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [(32, [1.0, 2.0], 2), (33, [1.0, 2.0, 0.0], 1), (34, [-1.0, -2.0], 1)]
    duplicate_rows = [(3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (2, [1e200, 2e200], 1)]
    actual = cluster_embeddings(
        table(spark, rows + duplicate_rows, VECTOR_SCHEMA)
    ).collect()
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert Counter(actual) == Counter(
        [*singletons, (3, 2, 2, False), (3, 2, 2, False), (2, 2, 2, True)]
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_embeddings(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_multi_index_probes_cells_within_radius_nearest_first():
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(300, 7)))
    index = MultiIndex.fit(vectors, 6, cosine=0.9, recall=0.99)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    cells, offsets = index.visits(vectors)
    for vector, probed_cells in zip(vectors, np.split(cells, offsets[1:-1])):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        n_within_radius = (distances <= distances.min() + index.reach).sum()
        assert probed_cells.tolist() == np.argsort(distances)[:n_within_radius].tolist()
    assert 1 < np.diff(offsets).mean() < 12
