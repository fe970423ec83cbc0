"""End-to-end tests for the corpus jobs on the test datasets."""

import zlib

import pandas as pd
import pytest

from stratafit.llm import jobs, jobs_sql
from stratafit.llm.__main__ import main
from tests.comparison import assert_matches_sql
from tests.llm.test_pii import find_reference_spans


@pytest.fixture
def run(spark, small_dir):
    documents = pd.read_parquet(f"{small_dir}/documents.parquet")

    def run_and_join_documents(job):
        result = job(spark, small_dir).toPandas()
        assert len(result) == len(documents)
        return documents.merge(result, on="doc_id", validate="one_to_one")

    return run_and_join_documents


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.substring_dedup, jobs_sql.REPEATED_WORDS),
        (jobs.jaccard_join, jobs_sql.JACCARD_GROUPS),
    ],
    ids=["substring_dedup", "jaccard_join"],
)
def test_exact_job_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


def test_toxicity_classifier_is_accurate_on_held_out_set(run, small_dir):
    result = run(jobs.toxicity_scores).merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (held_out.predicted == held_out.toxic).mean() > 0.95


def test_language_identifier_is_accurate_on_held_out_set(run):
    held_out = run(jobs.language_predictions).query("held_out and lang_pred != 'und'")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.95


def test_trigram_model_outperforms_unigram_baseline_on_held_out_set(run):
    result = run(jobs.fluency_scores)
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_pii_spans_are_listed_by_kind_and_start(run):
    result = run(jobs.personal_data_spans).query("n_learned == 0")
    expected = [
        ",".join(f"{k}:{a}:{b}" for k, a, b in find_reference_spans(text))
        for text in result.text
    ]
    assert result.spans.tolist() == expected
    assert result.n_card.tolist() == [spans.count("card") for spans in expected]


def test_flags_documents_containing_benchmark_items(run, small_dir):
    items = pd.read_parquet(f"{small_dir}/benchmark.parquet").text
    result = run(jobs.benchmark_contamination)
    has_exact_match = result.text.map(lambda text: any(item in text for item in items))
    assert has_exact_match.any() and (result.edits[has_exact_match] == 0).all()
    assert result.contaminated[~has_exact_match].mean() < 0.005


def test_cli_writes_result(spark, tiny_dir, tmp_path):
    main(["embedding_dedup", tiny_dir, str(tmp_path)])
    assert pd.read_parquet(tmp_path / "result").kept.all()
