"""End-to-end tests of the model jobs on raw articles, evaluated on holdout performance."""

import hashlib
import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from stratafit.catalog import JOBS
from stratafit.learners.stored import load_networks
from stratafit.operators.splits import stratified_folds
from stratafit.plans import study
from stratafit.plans.articles_sql import FEATURE_LIST, PREPARED_CTES
from stratafit.plans.deliveries_sql import LATEST_DELIVERED_ARTICLES
from tests.builders import pairwise_auc
from tests.comparison import run_sql

pytestmark = pytest.mark.slow

MIN_AUC = {"tree": 0.6, "boosting": 0.8, "svm": 0.75, "mlp": 0.8}
HOLDOUT_JOBS = [f"{family}_holdout_scores" for family in MIN_AUC]


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    """Return the output root. Each job writes to a subdirectory named after it."""
    return tmp_path_factory.mktemp("jobs")


@pytest.fixture(scope="module")
def run(request, spark, small_dir, outputs):
    """Yield a getter for job results. Jobs run concurrently as fits mostly wait on short scans."""
    tests = [item for item in request.session.items if item.module is request.module]
    marked_jobs = [
        job for test in tests for mark in test.iter_markers("jobs") for job in mark.args
    ]
    parametrized_jobs = [
        test.callspec.params["job"] for test in tests if "job" in test.fixturenames
    ]

    def run_job(job):
        return JOBS[job](spark, small_dir, str(outputs / job)).toPandas()

    pool = ThreadPoolExecutor(5)
    futures = {
        job: pool.submit(run_job, job)
        for job in dict.fromkeys(parametrized_jobs + marked_jobs)
    }
    yield lambda job: futures[job].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def subjectivity(small_dir):
    sql = f"""
    WITH {PREPARED_CTES}
    SELECT text_id, p.target, split, fold, totalwordscount, {FEATURE_LIST} AS features
    FROM prepared p LEFT JOIN folds USING (task, text_id)
    JOIN (SELECT text_id, totalwordscount FROM articles) USING (text_id)
    WHERE task = 'subjectivity' ORDER BY text_id
    """
    return run_sql(sql, small_dir).to_pandas()


def get_sample_indices(pdf, salt, sample_size):
    keys = [
        hashlib.md5(f"42:{salt}:{text_id}".encode()).hexdigest()
        for text_id in pdf.text_id
    ]
    return np.argsort(keys)[:sample_size]


@pytest.fixture(scope="module")
def sample(subjectivity):
    train = subjectivity.query("split == 'train'")
    return train.iloc[get_sample_indices(train, "sample", round(len(train) * 70 / 100))]


@pytest.mark.parametrize(("family", "job"), list(zip(MIN_AUC, HOLDOUT_JOBS)))
def test_holdout_scores_match_report(run, outputs, family, job):
    scores, min_auc = run(job), MIN_AUC[family]
    (report,) = map(pd.read_csv, outputs.glob(f"{job}/report/*.csv"))
    for auc, group in scores.merge(report).groupby("holdout_auc"):
        decision_values = group.margin if family == "svm" else group.score - 0.5
        assert (
            min_auc <= auc == pytest.approx(pairwise_auc(group.target, decision_values))
        )
        assert (group.prediction == (decision_values > 0)).all()
        assert group.score.iloc[decision_values.argsort()].is_monotonic_increasing
        assert ((group.target & group.prediction).sum(), len(group)) == tuple(
            group[["tp", "n_holdout"]].iloc[0]
        )


@pytest.mark.jobs("supervised_study", *HOLDOUT_JOBS)
def test_study_scores_match_standalone_jobs(run, outputs):
    run("supervised_study")
    for family, job in zip(MIN_AUC, HOLDOUT_JOBS):
        standalone_scores = (
            run(job).query("sample_percent == 65") if family == "tree" else run(job)
        )
        study_scores = pd.read_parquet(
            outputs / "supervised_study" / family / "holdout_scores"
        )
        merged = study_scores.merge(
            standalone_scores, on=["task", "text_id"], how="outer"
        )
        assert merged.score_x.tolist() == pytest.approx(
            merged.score_y.tolist(), abs=1e-6
        ), family


@pytest.mark.jobs("supervised_study")
def test_study_report_matches_scores_and_resumes_without_refitting(
    spark, small_dir, run, outputs, monkeypatch
):
    report = run("supervised_study")
    study_dir = outputs / "supervised_study"
    assert len(report) == 10 and report.holdout_auc.min() >= 0.6
    for row in report.itertuples():
        family_scores = pd.read_parquet(study_dir / row.family / "holdout_scores")
        task_scores = family_scores[family_scores.task == row.task]
        decision_values = (
            task_scores.margin if row.family == "svm" else task_scores.score
        )
        assert row.holdout_auc == pytest.approx(
            pairwise_auc(task_scores.target, decision_values)
        )

    stub_families = [
        replace(family, learner=None, sweeps=()) for family in study.FAMILIES
    ]
    stub_families[0] = replace(stub_families[0], sweeps=study.FAMILIES[0].sweeps[::2])
    monkeypatch.setattr(study, "FAMILIES", stub_families)
    resumed_df = study.supervised_study(
        spark, small_dir, str(study_dir), with_sweeps=True
    )
    pd.testing.assert_frame_equal(resumed_df.toPandas(), report)
    assert (
        len(pd.read_parquet(study_dir / "tree/sweeps/tree_cross_validation/result"))
        == 10
    )
    assert (
        len(pd.read_parquet(study_dir / "tree/sweeps/tree_learning_curve/splits")) == 90
    )
