import random

import numpy as np
import pyarrow as pa
import pytest

from stratafit.llm.subwords import SubwordBags
from stratafit.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_words,
    table,
)

# These insults and their misspellings are synthetic test data.
INSULTS = ["wazzyquack", "jyxwobbler", "quozzlewyx"]
MISSPELLED_INSULTS = ["wazzyquakc", "JYXWOBLER", "quozzlewyxes"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng, insults):
    words = generate_words(rng, rng.randint(20, 60)) + insults
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (n, text(rng, rng.choices(INSULTS, k=2 * (n % 5 == 0)))) for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
    ]
    docs += [(400, None), (401, ""), (None, "no id"), docs[0]]
    return fit_toxicity_model(
        table(spark, docs), table(spark, labels, LABEL_SCHEMA), TrainingConfig(200)
    )


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    rng = random.Random(1)
    rows = [
        (n, text(rng, rng.choices(MISSPELLED_INSULTS, k=3 * (n % 2))))
        for n in range(100)
    ]
    scored_rows = score_toxicity(table(spark, rows), model).collect()
    assert [row.predicted for row in scored_rows] == [
        row.doc_id % 2 for row in scored_rows
    ]


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = " ".join(generate_words(random.Random(2), 50_000) + INSULTS * 1000)
    rows = [(None, doc_text) for doc_text in [*EDGE_CASE_TEXTS, long_text, long_text]]
    *edge_case_rows, first_long, second_long = score_toxicity(
        table(spark, rows), model
    ).collect()
    assert (
        all(0 < row.score < 0.5 for row in edge_case_rows)
        and edge_case_rows[0].score == edge_case_rows[1].score
    )
    assert first_long.score == second_long.score > 0.5
    assert_extra_columns_preserved(first_long, "score")


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    empty_model = fit_toxicity_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        score_toxicity(table(spark, [(1, INSULTS[0])]), empty_model).first().predicted
        == 0
    )
    assert score_toxicity(table(spark, []), empty_model).collect() == []


def test_gradients_match_finite_differences_of_reference_softmax_loss():
    texts = ["ab abc", "abcdefg ab ab", "xyz"]
    labels = np.array([0, 1, 0])
    bags = SubwordBags.of(pa.array(texts))
    rng = np.random.default_rng(0)
    buckets = np.unique(bags.buckets)
    parameters = [rng.normal(size=shape) for shape in [(len(buckets), 3), (3, 2), 2]]
    buckets_per_text = [
        np.concatenate(
            [SubwordBags.of(pa.array([word])).buckets for word in text.split()]
        )
        for text in texts
    ]

    def compute_loss(embeddings, weights, biases):
        mean_embeddings = np.array(
            [
                embeddings[np.searchsorted(buckets, text_buckets)].mean(axis=0)
                for text_buckets in buckets_per_text
            ]
        )
        exp_logits = np.exp(mean_embeddings @ weights + biases)
        return -np.log(exp_logits[np.arange(3), labels] / exp_logits.sum(axis=1)).sum()

    gradients = ToxicityModel(buckets, *parameters).gradients(bags, labels, np.ones(3))
    for param_index, gradient in enumerate(gradients):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = [
            values + delta if i == param_index else values
            for i, values in enumerate(parameters)
        ]
        assert compute_loss(*perturbed) - compute_loss(*parameters) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
