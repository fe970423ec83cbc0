"""Corpus processing jobs. Each applies one operator to a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
)

from stratafit.llm.decontamination import find_contamination
from stratafit.llm.embeddings import CosineJoin, cluster_embeddings
from stratafit.llm.jaccard import JaccardJoin, cluster_by_jaccard
from stratafit.llm.language import fit_language_identifier, identify_languages
from stratafit.llm.language_model import fit_language_model, score_fluency
from stratafit.llm.packing import pack_documents
from stratafit.llm.pii import combine_spans, detect_pii
from stratafit.llm.pii_rules import RULES
from stratafit.llm.substrings import remove_repeated_passages
from stratafit.llm.tables import in_fold, read_corpus_table
from stratafit.llm.tokenization import default_tokenizer_file
from stratafit.llm.toxicity import fit_toxicity_model, score_toxicity


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the hash of the remaining
    words joined by single spaces.
    """
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), min_words=50)
    normalized_text = regexp_replace(
        coalesce("kept_text", lit("")), r"[\x09-\x0D]", " "
    )
    kept_words = array_join(array_remove(split(normalized_text, " "), ""), " ")
    digest = sha2(kept_words, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the ids.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    texts = _read_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        texts, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(texts, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the ids.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    held_out = in_fold(2, 4)
    identifier = fit_language_identifier(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), identifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.
    """
    return cluster_by_jaccard(
        _read_texts(spark, data_dir), JaccardJoin(shingle_words=4, threshold=0.85)
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return cluster_embeddings(vectors, CosineJoin(threshold=0.98))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each segment.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset``. The tokenizer is loaded from ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    segments = pack_documents(
        _read_texts(spark, data_dir), default_tokenizer_file(), window=1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the ids.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``,
    ``score`` and ``perplexity``.
    """
    texts = _read_texts(spark, data_dir)
    held_out = in_fold(1, 5)
    model = fit_language_model(texts.filter(~held_out), order=3)
    return score_fluency(texts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personally identifiable information (PII) in each document.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` for the
    rule-based matches; all ``spans`` as comma-separated ``kind:start:end``; and ``n_learned``.
    """

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter("rule_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(labels, ",")

    return detect_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_rule_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(col("rule_spans")), 256).alias("base_sha256"),
        format_spans(combine_spans()).alias("spans"),
        size("learned_spans").cast("long").alias("n_learned"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and ``edits`` of the
    closest match.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matches_by_edits = expr(
        "transform(matches, x -> struct(x.edits AS edits, x.item_id AS item_id))"
    )
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        *(
            array_min(matches_by_edits)[name].alias(name)
            for name in ("item_id", "edits")
        ),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
