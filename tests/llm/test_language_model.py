import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stratafit.llm.hash_arrays import Shard
from stratafit.llm.language_model import (
    KneserNeyModel,
    fit_language_model,
    score_fluency,
)
from stratafit.llm.ngram_counts import TokenBatch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_words,
    table,
)

VOCABULARY = sorted(set(generate_words(random.Random(0), 1500)))


def generate_markov_text(rng, n_words):
    """Generate text from a first-order Markov chain with heavily skewed word frequencies."""
    word_ids = [0]
    for _ in range(n_words):
        successor_id = word_ids[-1] * 7 + 1
        pareto_id = int(rng.paretovariate(0.4))
        word_ids.append(rng.choice([successor_id, pareto_id]) % len(VOCABULARY))
    return " ".join(VOCABULARY[word_id] for word_id in word_ids[1:])


TRAINING_TEXTS = (
    [generate_markov_text(random.Random(n), n % 60) for n in range(200)]
    + EDGE_CASE_TEXTS
    + ["ONE one"] * 2
)


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text, order):
    padded = ["begin"] * (order - 1) + reference_tokenize(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def build_reference_model(order):
    counts = [
        Counter(
            ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text, order)
        )
    ]
    while len(counts) < order:
        counts.insert(0, Counter(ngram[1:] for ngram in counts[0]))
    counts_by_context = defaultdict(list)
    discounts = []
    for order_counts in counts:
        n = Counter(order_counts.values())
        estimates = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        )
        discounts.append([0, *estimates])
        for ngram, count in order_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[0]) + 1)
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        count = counts[len(ngram) - 1][ngram]
        discount = discounts[len(ngram) - 1]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.fixture(scope="module", params=[1, 3])
def model(request, spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("a model") / "new")
    fit_language_model(
        table(spark, enumerate(TRAINING_TEXTS)),
        request.param,
        model_dir,
        shard_bytes=40_000,
    )
    return KneserNeyModel.load(model_dir)


def test_scores_match_reference_kneser_ney(spark, model):
    order = len(model.discounts)
    texts = [
        *TRAINING_TEXTS[-20:],
        generate_markov_text(random.Random(-999), 400),
        "new",
    ]
    probability = build_reference_model(order)
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = score_fluency(
        table(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [row.text for row in rows] == texts and model.n_tokens == counts.total()
    for row in rows:
        token_counts = [counts[token] for token in reference_tokenize(row.text)]
        score = sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(row.text, order)
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert (row.score, row.perplexity) == pytest.approx(
            (score, 10 ** (-score / len(token_counts)))
        )
    assert_extra_columns_preserved(rows[0], "score")


@pytest.mark.parametrize("context", ["", TRAINING_TEXTS[5], "never seen"])
def test_next_token_probabilities_sum_to_one(model, context):
    words = {
        word.decode()
        for text in TRAINING_TEXTS
        for word in reference_tokenize(text)[:-1]
    }
    texts = pa.array([f"{context} {word}" for word in [*words, "unknown!", ""]])
    tokens = TokenBatch.of(texts, model.store, len(model.discounts))
    next_token_indices = tokens.offsets[:-1] + len(context.split())
    assert model.probabilities(tokens)[next_token_indices].sum() == pytest.approx(1)


def test_empty_model_treats_all_tokens_as_unknown(spark):
    empty_model = fit_language_model(table(spark, []))
    row = score_fluency(table(spark, [(1, "two words")]), empty_model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_fluency(table(spark, []), empty_model).collect() == []
    with pytest.raises(FileExistsError):
        fit_language_model(table(spark, []), folder=empty_model.store.folder)


def test_shard_lookup_finds_only_stored_keys_despite_collisions():
    keys = np.sort(np.random.default_rng(0).integers(0, 1 << 54, 10_000, np.uint64))
    values = np.arange(1, 10_001)[None]
    actual = Shard.of(keys[::2], values[:, ::2]).look_up(keys)
    assert (actual == values * (values % 2)).all()
