"""A fastText-style toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams, which a linear
softmax layer maps to a probability. This tolerates misspelled insults, which retain many n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from stratafit.execution import broadcast
from stratafit.functions.arrays import safe_divide, sigmoid
from stratafit.llm.frames import Columns, bounded_sample, with_text_results
from stratafit.llm.subwords import N_BUCKETS, SubwordBags
from stratafit.operators.joins import join_lookup

TOXICITY_THRESHOLD = 0.5

# A two-class softmax depends only on the toxic logit minus the clean logit.
_CLASS_CONTRAST = np.array([-1.0, 1.0])

# Exponential decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = (0.8, 0.95)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Training uses a sample of whole texts, capped per class by count and total bytes, with balanced
    class weights. Subwords that occur in fewer than ``min_texts`` sampled texts get no embedding.
    """

    max_texts_per_class: int = 4000
    max_bytes_per_class: int = 4 << 20
    min_texts: int = 3
    dimensions: int = 8
    epochs: int = 60
    softmax_rate: float = 0.1
    vector_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for the learned ``buckets``, and a softmax layer over their mean."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        """Per-bucket logits. Both layers are linear, so projection can precede mean pooling."""
        logits = np.zeros(N_BUCKETS, np.float32)
        logits[self.buckets] = self.vectors @ (self.weights @ _CLASS_CONTRAST)
        return logits

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        mean_logits = bags.sum_per_text(self._bucket_logits) / bags.sizes()
        return sigmoid(mean_logits + self.biases @ _CLASS_CONTRAST)

    def gradients(
        self, bags: SubwordBags, is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weighted log-loss gradients for the vectors, weights and biases."""
        errors = sample_weights * (self.probabilities(bags) - is_toxic)
        per_bucket = bags.sum_per_bucket(errors / bags.sizes())[self.buckets]
        return (
            np.outer(per_bucket, self.weights @ _CLASS_CONTRAST),
            np.outer(per_bucket @ self.vectors, _CLASS_CONTRAST),
            errors.sum() * _CLASS_CONTRAST,
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``.

    Rows with a null id, text or label are ignored. Texts are deduplicated, and conflicting labels
    resolve to toxic. If either class has no examples, the model classifies every text as clean.
    """
    sample = _sample_training_data(docs, labels, config).toArrow().sort_by("text")
    is_toxic = np.asarray(sample["toxic"]) == 1
    if is_toxic.all() or not is_toxic.any():
        empty_buckets = np.empty(0, np.int64)
        return ToxicityModel(
            empty_buckets, np.empty((0, 1)), np.zeros((1, 2)), -5 * _CLASS_CONTRAST
        )
    return _train_with_adam(
        SubwordBags.of(sample["text"].combine_chunks()), is_toxic, config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted`` (0 or 1).

    Rows are scored independently, without a shuffle. Null or empty texts are scored from the
    biases alone, and a score of exactly 0.5 is classified as toxic. Other columns pass through.
    """
    model_bc = broadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        scores = model_bc.value.probabilities(SubwordBags.of(texts))
        return {
            "score": scores,
            "predicted": (scores >= TOXICITY_THRESHOLD).astype(np.int32),
        }

    return with_text_results(docs, score_batch, "score double, predicted int")


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labeled texts per class. Ids are sampled first, so only their texts are shuffled."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(doc_labels, config.max_texts_per_class, per="toxic")
    fits_budget = octet_length("text") <= config.max_bytes_per_class
    texts = (
        join_lookup(
            docs.select("doc_id", "text").filter(fits_budget),
            sampled_labels,
            ["doc_id"],
        )
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("place").alias("place"))
    )
    window = Window.partitionBy("toxic").orderBy("place", "text")
    within_limits = (
        F.sum(octet_length("text")).over(window) <= config.max_bytes_per_class
    ) & (count("*").over(window) <= config.max_texts_per_class)
    return (
        texts.withColumn("within", within_limits)
        .filter("within")
        .select("text", "toxic")
    )


def _train_with_adam(
    bags: SubwordBags, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Jointly train the embeddings and the softmax layer with full-batch Adam."""
    toxic_counts = bags.texts_per_bucket(is_toxic)
    clean_counts = bags.texts_per_bucket(~is_toxic)
    buckets = np.flatnonzero(toxic_counts + clean_counts >= config.min_texts)
    lr_scales = _learning_rate_scales(toxic_counts[buckets], clean_counts[buckets])[
        :, None
    ]
    learning_rates = (
        config.vector_rate * lr_scales,
        config.softmax_rate,
        config.softmax_rate,
    )
    sample_weights = 0.5 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    rng = np.random.default_rng(config.seed)
    params = (
        rng.normal(0, 0.01, (len(buckets), config.dimensions)),
        rng.normal(0, 0.3, (config.dimensions, 2)),
        np.zeros(2),
    )
    moments = [np.zeros((2, *param.shape)) for param in params]
    for epoch in range(1, config.epochs + 1):
        grads = ToxicityModel(buckets, *params).gradients(
            bags, is_toxic, sample_weights
        )
        bias_correction = np.sqrt(1 - _ADAM_BETAS[1] ** epoch) / (
            1 - _ADAM_BETAS[0] ** epoch
        )
        for param, (exp_avg, exp_avg_sq), grad, lr in zip(
            params, moments, grads, learning_rates
        ):
            exp_avg += (1 - _ADAM_BETAS[0]) * (grad - exp_avg)
            exp_avg_sq += (1 - _ADAM_BETAS[1]) * (grad**2 - exp_avg_sq)
            param -= bias_correction * lr * safe_divide(exp_avg, np.sqrt(exp_avg_sq))
    return ToxicityModel(buckets, *params)


def _learning_rate_scales(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior_count: int = 5
) -> np.ndarray:
    """Return the learning rate multiplier for each subword's embedding.

    An insult is a small fraction of its text, so with a uniform rate the model would first overfit
    the many rare subwords in toxic texts. The multiplier therefore rises steeply with a subword's
    association with the toxic class, smoothed by ``prior_count`` pseudo-counts at the base rate.
    """
    total_counts = toxic_counts + clean_counts
    base_rate = safe_divide(toxic_counts.sum(), total_counts.sum())
    association = safe_divide(
        (toxic_counts - base_rate * total_counts) / (total_counts + prior_count),
        1 - base_rate,
    )
    return np.maximum(association, 0.05) ** 3
