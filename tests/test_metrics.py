import numpy as np
import pytest

from stratafit.execution import create_local_df
from stratafit.functions.arrays import sigmoid
from stratafit.operators import metrics
from stratafit.operators.ranking import ValueRanges, with_running_totals
from tests.builders import pairwise_auc


def make_scores_df(spark, groups, column="score"):
    records = [
        (name, int(label), score)
        for name, group in groups.items()
        for label, score in zip(*group)
    ]
    return create_local_df(spark, records, f"model string, label int, {column} double")


def test_metrics_match_hand_computed_values(spark):
    scores_df = make_scores_df(
        spark, {"m": ([0, 0, 1, 0, 1, 1], [0.1, 0.4, 0.4, 0.8, 0.8, 0.9])}
    )
    assert metrics.roc_auc(scores_df, []).first() == (3, 3, pytest.approx(7 / 9))
    assert metrics.accuracy_and_brier(scores_df, []).first() == pytest.approx(
        (6, 4 / 6, 1.22 / 6)
    )
    assert scores_df.agg(*metrics.confusion_counts()).first() == (2, 1, 1, 2)


def test_value_ranges_are_balanced_on_skewed_values(spark):
    df = spark.range(32_000).selectExpr("0.5 + pow(id / 32000, 4) * 1e-6 AS x")
    ranges = ValueRanges.of(df, "x", rows_per_range=2000)
    sizes = df.groupBy(ranges.number("x")).count().toPandas()["count"]
    assert len(sizes) == 16 and sizes.max() < 3000


def test_running_totals_span_ranges_and_preserve_null_groups(spark):
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS g", "double(id) AS x", "1 AS n"
    )
    totals = with_running_totals(
        df, ["g"], ["x"], ["n"], ValueRanges.of(df, "x", 20)
    ).collect()
    assert sorted((r.x, r.n_before, r.n_total) for r in totals) == [
        (x, x // 3, 100) for x in range(300)
    ]


def test_auc_is_exact_across_ranges(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=3000)
    scores = np.where(
        rng.random(3000) < 0.4, 0.5, (labels + rng.normal(size=3000)).round(2)
    )
    groups = {"hot": (labels, scores), "small": (labels[:9], scores[:9])}
    scores_df = make_scores_df(spark, groups)
    ranges = ValueRanges.of(scores_df, "score", rows_per_range=100)
    auc_df = metrics.auc_from_counts(
        metrics.count_classes_by_score(scores_df, ["model"]), ["model"], ranges
    )
    assert dict(auc_df.select("model", "auc").collect()) == pytest.approx(
        {name: pairwise_auc(*group) for name, group in groups.items()}
    )


def test_approximate_auc_is_within_tolerance_on_edge_case_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=6000)
    noisy_scores = sigmoid(labels + rng.normal(size=6000))
    groups = {
        "smooth": (labels, noisy_scores),
        "crowded": (labels, 0.5 + noisy_scores * 1e-9),
        "tied": (labels, noisy_scores.round(1)),
        "tiny": (labels[:7], noisy_scores[:7]),
    }
    scores_df = make_scores_df(spark, groups | {"one class": ([1, 1], [0.2, 0.3])})
    actual = {
        row.model: row
        for row in metrics.approximate_roc_auc(scores_df, ["model"]).collect()
    }
    assert actual["one class"][1:] == (2, 0, None)
    for name, (y_true, y_score) in groups.items():
        expected = (y_true.sum(), (1 - y_true).sum(), pairwise_auc(y_true, y_score))
        assert actual[name][1:] == pytest.approx(expected, abs=0.005)
