import numpy as np
from pyspark.sql.functions import lit

from stratafit.execution import create_local_df
from stratafit.llm.linking import connect_blocks
from tests.llm.corpora import reference_connected_components

MEMBER_SCHEMA = "block int, digest binary, node long, copies long, position double"
MEMBERS_PER_SALT_BUCKET = 10


def cluster_points(spark, positions):
    """Cluster 1-D points within distance 1; return each point's root and the pair-search count."""
    search_counter = spark.sparkContext.accumulator(0)

    def find_close_pairs(members):
        search_counter.add(1)
        coords = members["position"].to_numpy()
        return np.nonzero(np.triu(np.abs(coords[:, None] - coords) <= 1, 1))

    rows = [
        (0, b"%d" % node, node, 1, float(position))
        for node, position in enumerate(positions)
    ]
    edges_df = connect_blocks(
        create_local_df(spark, rows, MEMBER_SCHEMA),
        find_close_pairs,
        lit(1),
        MEMBERS_PER_SALT_BUCKET,
    )
    roots = reference_connected_components(
        range(len(rows)), edges_df.select("node", "root").collect()
    )
    return list(roots.values()), search_counter.value


def test_large_near_duplicate_cluster_needs_about_one_search_per_salt_bucket(spark):
    roots, n_searches = cluster_points(spark, [0] * 100 * MEMBERS_PER_SALT_BUCKET)
    assert set(roots) == {0} and n_searches <= 100


def test_links_members_with_single_neighbor_in_skewed_block(spark):
    dense_cluster = [0] * 500
    chain = [1, 2, 3, 4]
    pair = [20, 21]
    singleton = [30]
    roots, n_searches = cluster_points(spark, dense_cluster + chain + pair + singleton)
    assert roots == [0] * 504 + [504, 504, 506]
    assert n_searches < 3 * len(roots) / MEMBERS_PER_SALT_BUCKET
