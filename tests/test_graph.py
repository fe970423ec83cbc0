import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from stratafit.operators.joins import SaltedJoin

STAR_EDGES = [(0, node) for node in range(1, 150)]
CLIQUE_EDGES = list(itertools.combinations(range(1, 10), 2))
CHAIN_EDGES = [(node, node + 1) for node in range(10, 200)]
EDGES = STAR_EDGES + CLIQUE_EDGES + CHAIN_EDGES


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(900).selectExpr("if(id % 3 = 0, 7, id % 50) AS key", "id")
    lookup_df = spark.range(80).selectExpr("id % 40 AS key", "-id AS other")
    salted_join = SaltedJoin.for_key(skewed_df, "key", rows_per_lane=50)
    assert salted_join.hot_keys.collect() == [(7, 7)]
    actual_df = salted_join(skewed_df, lookup_df, ["key"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
