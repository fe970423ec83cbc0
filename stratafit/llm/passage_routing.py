"""Filter a corpus down to candidate duplicate passages, with no false negatives.

A window is a fixed number of consecutive words. Its anchor is the minimum hash of its shorter
shingles (winnowing; Schleimer et al., 2003), so equal windows have equal anchors, and adjacent
windows usually share one. Anchors are shuffled for the whole corpus, but windows are shuffled only
where anchors repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    min_by,
    monotonically_increasing_id,
    sort_array,
)

from stratafit.execution import materialize
from stratafit.llm import ragged
from stratafit.llm.fingerprints import find_shared_fingerprints
from stratafit.llm.frames import Columns, document_keys, map_text_chunks
from stratafit.llm.words import CASE_SENSITIVE_TABLE, WordSpans, rolling_hashes
from stratafit.operators.joins import join_lookup

# Longer ranges are split into overlapping passages so that no single document overloads a shard.
MAX_PASSAGE_WINDOWS = 2048

_PASSAGE_SCHEMA = (
    "doc_id long, row_key long, id_key long, start long, n_words long, text binary"
)


def find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages covering every window that occurs under more than one ``doc_id``.

    Each row has a ``passage`` id, the document keys, the ``start`` word offset in the document,
    ``n_words`` and ``text``. The ids are nondeterministic, so write the result before using them.
    """
    keys = [key.alias(name) for name, key in document_keys().items()]
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), F.hash("text").alias("version"), *keys, "text"
    )
    anchors = materialize(
        map_text_chunks(
            texts.select("doc_id", "version", "text"),
            lambda rows: _extract_anchors(rows, window),
            "doc_id long, version int, fingerprint long, start int, end int",
        )
    )
    starts = collect_set("start")
    ends = collect_set("end")
    merged_ranges = (
        find_shared_fingerprints(anchors, "doc_id")
        .groupBy("doc_id", "version")
        .agg(
            sort_array(array_except(starts, ends)).alias("starts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        )
    )
    candidate_docs = join_lookup(texts, merged_ranges, ["doc_id", "version"])
    passages = map_text_chunks(
        candidate_docs, lambda rows: _extract_passages(rows, window), _PASSAGE_SCHEMA
    )
    return passages.withColumn("passage", monotonically_increasing_id())


def route_passages(passages: DataFrame, window: int) -> DataFrame:
    """Pair each ``passage`` with every ``source`` where one of its window hashes first occurs."""
    fingerprints = map_text_chunks(
        passages.select("doc_id", "passage", "text"),
        lambda rows: _fingerprint_windows(rows, window),
        "doc_id long, passage long, fingerprint long",
    )
    shared = find_shared_fingerprints(
        fingerprints, "doc_id", min_by("passage", "doc_id").alias("source")
    )
    return shared.filter("doc_id > first").select("passage", "source").distinct()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, doubling the width on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_anchors(rows: pa.RecordBatch, window: int) -> Columns:
    """Return the range ``[start, end)`` of each run of consecutive windows that share an anchor."""
    words = WordSpans.of(rows["text"], CASE_SENSITIVE_TABLE)
    shingle_size = -(-window // 3)
    shingle_starts = np.arange(len(words.starts) - shingle_size + 1)
    min_hashes = _sliding_minimum(
        rolling_hashes(words.hashes(), shingle_starts, shingle_starts + shingle_size),
        window - shingle_size + 1,
    )
    doc_indices, starts = words.windows(window)
    run_starts = ragged.find_run_starts(doc_indices, min_hashes[starts])
    lengths = np.diff(run_starts, append=len(starts))
    doc_indices = doc_indices[run_starts]
    starts = starts[run_starts]
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "version": rows["version"].take(doc_indices),
        "fingerprint": min_hashes[starts].view(np.int64),
        "start": starts - words.offsets[doc_indices],
        "end": starts - words.offsets[doc_indices] + lengths,
    }


def _extract_passages(rows: pa.RecordBatch, window: int) -> Columns:
    words = WordSpans.of(rows["text"], CASE_SENSITIVE_TABLE)
    (starts, n_ranges), (ends, _) = map(
        ragged.from_lists, (rows["starts"], rows["ends"])
    )
    n_passages = -((starts - ends) // MAX_PASSAGE_WINDOWS)
    range_indices = ragged.parent_indices(n_passages)
    doc_indices = ragged.parent_indices(n_ranges)[range_indices]
    starts = starts[range_indices] + MAX_PASSAGE_WINDOWS * ragged.concat_ranges(
        0, n_passages
    )
    n_words = np.minimum(ends[range_indices] - starts, MAX_PASSAGE_WINDOWS) + window - 1
    first_word_indices = words.offsets[doc_indices] + starts
    byte_ranges = zip(
        words.starts[first_word_indices], words.ends[first_word_indices + n_words - 1]
    )
    return {
        **{
            name: rows[name].take(doc_indices)
            for name in ("doc_id", "row_key", "id_key")
        },
        "start": starts,
        "n_words": n_words,
        "text": [words.data[start:end].tobytes() for start, end in byte_ranges],
    }


def _fingerprint_windows(rows: pa.RecordBatch, window: int) -> Columns:
    words = WordSpans.of(rows["text"], CASE_SENSITIVE_TABLE)
    passage_indices, starts = words.windows(window)
    return {
        "doc_id": rows["doc_id"].take(passage_indices),
        "passage": rows["passage"].take(passage_indices),
        "fingerprint": rolling_hashes(words.hashes(), starts, starts + window).view(
            np.int64
        ),
    }
