import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stratafit.operators import splits
from stratafit.operators.draws import sampling_key, find_cutoffs
from stratafit.operators.splits import FIT, TEST, VALIDATE


def make_labelled_df(spark, n_rows, n_positive, n_partitions=3):
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "'t' AS task", "id AS text_id", f"int(id < {n_positive}) AS target"
    )


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=4), st.integers(0, 100))
def test_quotas_sum_to_sample_size_and_are_within_one_of_proportional(sizes, percent):
    quotas = splits.allocate_class_quotas(dict(enumerate(sizes)), percent)
    total_quota = sum(quotas.values())
    assert 0 <= 100 * total_quota - sum(sizes) * percent < 100
    for label, size in enumerate(sizes):
        assert abs(quotas[label] * sum(sizes) - total_quota * size) < sum(sizes)


def test_quota_tie_is_broken_by_smaller_class_label():
    assert splits.allocate_class_quotas({0: 2, 1: 2}, 20) == {0: 1, 1: 0}


@pytest.mark.parametrize("max_listed", [1, 1024])
def test_cutoffs_match_full_sort(spark, max_listed):
    ranks = [0, 1, 777, 778, 5000]
    keys_df = make_labelled_df(spark, 5000, 0).select(
        "task", sampling_key("x").alias("draw")
    )
    cutoffs = find_cutoffs(
        keys_df, lambda sizes: dict.fromkeys(sizes, ranks), max_listed
    )
    sorted_keys = [
        "",
        *sorted(hashlib.md5(f"42:x:{n}".encode()).hexdigest() for n in range(5000)),
    ]
    assert cutoffs.keys == {("t",): [sorted_keys[rank] for rank in ranks]}
    assert cutoffs.sizes == {("t",): 5000}


def test_holdout_is_independent_of_partitioning_and_avoids_shuffle(spark):
    single_partition_df, multi_partition_df = (
        splits.stratified_holdout(make_labelled_df(spark, 87, 76, n)) for n in (1, 7)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())
    assert dict(
        splits.filter_holdout_rows(single_partition_df)
        .groupBy("target")
        .count()
        .collect()
    ) == {0: 2, 1: 16}
    assert multi_partition_df.rdd.getNumPartitions() == 7


def test_small_classes_fill_only_the_first_folds(spark):
    folds = splits.stratified_folds(make_labelled_df(spark, 4, 1))
    assert [(s.labels["fold"], s.n_fit, s.n_test) for s in folds.splits] == [
        (1, 2, 2),
        (2, 3, 1),
        (3, 3, 1),
    ]


def test_sample_sizes_round_half_to_even(spark):
    train_df = make_labelled_df(spark, 10, 5).withColumn("split", lit("train"))
    samples = splits.sample_train_splits(train_df, [65, 75, 85])
    counts_df = samples.assignments("sample_percent").groupBy("sample_percent").count()
    assert dict(counts_df.collect()) == {65: 6, 75: 8, 85: 8}


def test_validation_rows_are_stratified_sample_of_training_rows(spark):
    folds = splits.stratified_folds(make_labelled_df(spark, 500, 125))
    validation_folds = splits.with_validation_splits(folds, [10, 40])
    original_roles = {row.text_id: row.roles for row in folds.rows.collect()}
    rows = validation_folds.rows.collect()
    for split in validation_folds.splits:
        fold, percent = split.labels["fold"] - 1, split.labels["validation_percent"]
        role_transitions = {
            (original_roles[row.text_id][fold], row.roles[split.index]) for row in rows
        }
        assert role_transitions == {(FIT, FIT), (FIT, VALIDATE), (TEST, TEST)}
        targets = [row.target for row in rows if row.roles[split.index] == VALIDATE]
        assert (len(targets), sum(targets)) == (4 * percent, percent)


def test_empty_input_returns_no_splits(spark):
    holdout_df = splits.stratified_holdout(make_labelled_df(spark, 0, 0))
    assert holdout_df.isEmpty()
    assert not splits.repeated_splits(holdout_df).splits
