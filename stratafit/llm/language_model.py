"""N-gram language model with interpolated modified Kneser-Ney smoothing.

Follows Chen and Goodman (1998). There is no sampling or pruning: the model stores every n-gram in
the training data, so its size grows with the corpus.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from stratafit.execution import broadcast, new_scratch_path
from stratafit.functions.arrays import hashed_bits
from stratafit.llm import ragged
from stratafit.llm.frames import Columns, with_text_results
from stratafit.llm.hash_arrays import HashStore
from stratafit.llm.ngram_counts import (
    TEXT_CHUNK_BYTES,
    WORDS_TABLE,
    TokenBatch,
    count_ngrams,
    grams_table,
)

# Discounts for counts of 0, 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram counts in ``store``, plus the parameters that convert them to probabilities.

    ``discounts`` has one row per n-gram order, starting with unigrams. ``root`` holds the statistics
    of the empty context. ``n_tokens`` and ``n_types`` are the total and distinct training token
    counts, including one end-of-text token per text.
    """

    store: HashStore
    discounts: list[list[float]]
    root: list[int]
    n_texts: int
    n_tokens: int
    n_types: int

    def save(self) -> None:
        """Write the model parameters to ``model.json`` in the store's folder."""
        file_system, path = fs.FileSystem.from_uri(f"{self.store.folder}/model.json")
        store_config = {"folder": self.store.folder, "n_shards": self.store.n_shards}
        with file_system.open_output_stream(path) as stream:
            stream.write(json.dumps(vars(self) | {"store": store_config}).encode())

    @classmethod
    def load(cls, folder: str) -> KneserNeyModel:
        """Load the model that :func:`fit_language_model` saved to ``folder`` (URI or absolute path)."""
        file_system, path = fs.FileSystem.from_uri(f"{folder}/model.json")
        with file_system.open_input_stream(path) as stream:
            fields = json.load(stream)
        return cls(**fields | {"store": HashStore(**fields["store"])})

    def probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return the probability of each predicted token.

        Interpolation starts from the uniform distribution and proceeds to the highest order.
        """
        probabilities = np.full(len(tokens.predicted), 1 / (self.n_types + 1))
        keys = np.zeros(len(tokens.ids), np.uint64)
        context_stats = np.array(self.root)[:, None]
        for order, discounts in enumerate(np.array(self.discounts), 1):
            keys = hashed_bits(np.roll(keys, 1), tokens.ids)
            ngram_stats = self.store.look_up(grams_table(order), keys)
            counts, (totals, *successor_counts) = (
                ngram_stats[0, tokens.predicted],
                context_stats,
            )
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts[1:], successor_counts)
            )
            smoothed_counts = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            np.divide(smoothed_counts, totals, out=probabilities, where=totals > 0)
            context_stats = ngram_stats[1:].take(tokens.predicted - 1, axis=1)
        return probabilities

    def score(self, texts: pa.Array) -> Columns:
        tokens = TokenBatch.of(texts, self.store, len(self.discounts))
        counts = tokens.counts.copy()
        n_tokens = np.diff(tokens.offsets)
        counts[tokens.offsets[1:] - 1] = self.n_texts
        unigram_probs = (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))
        scores = ragged.segment_sums(
            np.log10(self.probabilities(tokens)), tokens.offsets
        )
        return {
            "n_tokens": n_tokens,
            "n_known": ragged.segment_sums(counts > 0, tokens.offsets),
            "base_score": ragged.segment_sums(np.log10(unigram_probs), tokens.offsets),
            "score": scores,
            "perplexity": 10 ** (-scores / n_tokens),
        }


def fit_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 4 << 20,
) -> KneserNeyModel:
    """Fit a model on the n-grams of every full ``text`` and save it to a new ``folder``.

    Text is split on ASCII whitespace, A-Z are lowercased, and an end-of-text token is appended. A
    null text contributes only that token. Duplicate rows are counted every time they occur. The
    model has one shard per ``shard_bytes`` of text and is written under the session's shared
    scratch folder by default.
    """
    if order < 1:
        raise ValueError("The order is at least 1.")
    spark = docs.sparkSession
    texts = docs.select("text")
    n_texts, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    store = HashStore.create(
        spark, folder or new_scratch_path(spark, "language-model"), n_shards
    )
    count_ngrams(texts, store, order)
    store.publish(spark)
    count_stats = _compute_count_stats(
        spark, store, [WORDS_TABLE, *map(grams_table, range(1, order + 1))]
    )
    word_stats = count_stats[0]
    unigram_stats = count_stats[1]
    model = KneserNeyModel(
        store,
        discounts=[_estimate_discounts(stats[1:5]) for stats in count_stats[1:]],
        root=[*unigram_stats[:3], sum(unigram_stats[3:])],
        n_texts=n_texts,
        n_tokens=word_stats[0] + n_texts,
        n_types=sum(word_stats[1:]) + (n_texts > 0),
    )
    model.save()
    return model


def score_fluency(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add the log10 probability (``score``) and ``perplexity`` of each full ``text``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (a unigram
    baseline with add-0.5 smoothing). Rows are scored independently, without a shuffle, and null
    texts are treated as empty. All out-of-vocabulary words share one probability, so a model
    trained on an empty table scores every text 0. Other columns pass through.
    """
    model.store.publish(docs.sparkSession)
    broadcast_model = broadcast(docs.sparkSession, model)
    return with_text_results(
        docs,
        lambda texts: broadcast_model.value.score(texts),
        _SCORES_SCHEMA,
        chunk_bytes=TEXT_CHUNK_BYTES,
    )


def _compute_count_stats(
    spark: SparkSession, store: HashStore, tables: list[str]
) -> list[list[int]]:
    """Return each table's total count, followed by its counts of counts for 1, 2, 3, 4 and 5+."""
    fields = ["total", "ones", "twos", "threes", "fours", "larger"]

    def summarize_shard(table: str, shard_id: int) -> list[int]:
        shard = store.shard(table, shard_id)
        counts = shard.values[-1 if table == WORDS_TABLE else 0].astype(np.int64)
        frequencies = np.bincount(shard.codes, minlength=len(counts))
        return [
            frequencies @ counts,
            *(frequencies[np.minimum(counts, 5) == n].sum() for n in range(1, 6)),
        ]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                columns = zip(*(summarize_shard(table, shard_id) for table in tables))
                yield pa.record_batch([tables, *map(list, columns)], ["name", *fields])

    schema = ", ".join(["name string", *(f"{name} long" for name in fields)])
    shard_stats = spark.range(store.n_shards).mapInArrow(summarize_partition, schema)
    stats_by_table = {
        name: stats for name, *stats in shard_stats.groupBy("name").sum().collect()
    }
    return [stats_by_table[table] for table in tables]


def _estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    if not all(counts_of_counts):
        return list(FALLBACK_DISCOUNTS)
    freqs = np.array(counts_of_counts)
    counts = np.arange(1, 4)
    estimates = (
        counts
        - (counts + 1) * freqs[0] / (freqs[0] + 2 * freqs[1]) * freqs[1:] / freqs[:-1]
    )
    return [0.0, *np.where(estimates > 0, estimates, FALLBACK_DISCOUNTS[1:]).tolist()]
