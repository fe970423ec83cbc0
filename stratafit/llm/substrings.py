"""Exact substring deduplication: remove passages that already occur in an earlier document.

Matching every document against automata for the whole corpus would be quadratic, so
:mod:`passage_routing` first finds candidate duplicates and the earlier passages they may repeat.
Those earlier passages form the reference set. It is sharded, a word-level suffix automaton is
built per shard, and each passage is matched only against the shards it was routed to. The matching
statistics give the maximal spans to remove, by exact word comparison rather than hashing.
"""

from __future__ import annotations

import math
import pickle
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stratafit.execution import ScratchTable, broadcast, materialize
from stratafit.llm.automaton import SuffixAutomaton
from stratafit.llm.frames import (
    Columns,
    ddl_to_arrow_schema,
    document_keys,
    with_facts,
    with_salt_buckets,
    with_text_results,
)
from stratafit.llm.passage_routing import route_passages, find_candidate_passages
from stratafit.llm.words import CASE_SENSITIVE_TABLE, WordSpans
from stratafit.operators.joins import MAX_BROADCAST_BYTES, join_lookup

# Sentinel that no word maps to, so matches cannot cross passage boundaries.
_PASSAGE_END = -1

_MATCHES_SCHEMA = "row_key long, id_key long, start long, end long"
_RESULTS_SCHEMA = "n_words long, n_removed long, removed array<struct<start long, end long>>, kept_text string"


@dataclass(frozen=True)
class ReferenceShard:
    """A suffix automaton over passages sorted by ``doc_id``, with each passage's start offset."""

    vocabulary: dict[bytes, int]
    doc_ids: list[int]
    starts: list[int]
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> ReferenceShard:
        vocabulary = {}
        doc_ids = []
        starts = [0]
        symbols = []
        for doc_id, text in sorted(passages):
            symbols += [
                vocabulary.setdefault(word, len(vocabulary)) for word in text.split()
            ]
            symbols.append(_PASSAGE_END)
            doc_ids.append(doc_id)
            starts.append(len(symbols))
        return cls(vocabulary, doc_ids, starts, SuffixAutomaton.of(symbols))

    def to_bytes(self) -> bytes:
        fields = (self.vocabulary, self.doc_ids, self.starts, tuple(self.automaton))
        return zlib.compress(pickle.dumps(fields), level=1)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> ReferenceShard:
        *fields, automaton = pickle.loads(zlib.decompress(serialized))
        return cls(*fields, SuffixAutomaton(*automaton))

    def repeated_spans(
        self, doc_id: int, text: bytes, min_words: int
    ) -> list[tuple[int, int]]:
        """Return maximal spans of at least ``min_words`` words found in lower-id documents."""
        limit = self.starts[bisect_left(self.doc_ids, doc_id)]
        lengths = self.automaton.matching_statistics(
            map(self.vocabulary.get, text.split()), limit
        )
        end_by_start = {
            end - n: end for end, n in enumerate(lengths, 1) if n >= min_words
        }
        return list(end_by_start.items())


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 100_000,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words found in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Adds ``n_words``, ``n_removed``, ``removed`` (the removed word spans) and ``kept_text`` (the
    remaining text, with its whitespace preserved).

    Each shard holds about ``shard_words`` words. The automata are broadcast if their total size is
    at most ``broadcast_bytes``; otherwise each is shuffled to the tasks that need it.

    A null text has zero words and stays null. Duplicates within a document, or between rows with
    the same id, are kept. Rows with a null id are never matched against other rows. Other columns
    pass through, and an empty input produces an empty result.
    """
    passages = materialize(find_candidate_passages(docs, min_words))
    routes = materialize(route_passages(passages, min_words))
    sources = routes.select(col("source").alias("passage")).distinct()
    reference = join_lookup(passages, sources, ["passage"])
    n_shards = math.ceil(
        (reference.agg(F.sum("n_words")).first()[0] or 1) / shard_words
    )

    def with_shard(df: DataFrame, key_col: str) -> DataFrame:
        return df.withColumn("shard", pmod(xxhash64(key_col), lit(n_shards)))

    automata = ScratchTable(_build_automata(with_shard(reference, "passage")))
    passage_shards = with_shard(routes, "source").select("passage", "shard").distinct()
    routed = join_lookup(passages, passage_shards, ["passage"])
    salted = with_salt_buckets(
        routed, "shard", col("n_words"), 10 * shard_words, by="passage"
    )
    matches = _find_repeated_spans(
        salted, automata, min_words, automata.n_bytes() <= broadcast_bytes
    )
    spans = sort_array(collect_set(struct("start", "end"))).alias("removed")
    annotated = with_facts(
        docs, matches.groupBy(*document_keys()).agg(spans), document_keys()
    )
    return with_text_results(annotated, _remove_spans, _RESULTS_SCHEMA, "removed")


def _build_automata(reference: DataFrame) -> DataFrame:
    def build_shard(passages: pa.Table) -> pa.Table:
        shard = ReferenceShard.of(
            zip(passages["doc_id"].to_pylist(), passages["text"].to_pylist())
        )
        return pa.table(
            {"shard": passages["shard"][:1], "automaton": [shard.to_bytes()]}
        )

    by_shard = reference.select("shard", "doc_id", "text").groupBy("shard")
    return by_shard.applyInArrow(build_shard, "shard long, automaton binary")


def _find_repeated_spans(
    salted: DataFrame, automata: ScratchTable, min_words: int, use_broadcast: bool
) -> DataFrame:
    """Find the repeated spans in each salt bucket (``lane``), as document-level word offsets."""
    schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)

    def match(passages: pa.Table, serialized: bytes) -> pa.Table:
        shard = ReferenceShard.from_bytes(serialized)
        spans = [
            {
                **passage,
                "start": passage["start"] + start,
                "end": passage["start"] + end,
            }
            for passage in passages.to_pylist()
            for start, end in shard.repeated_spans(
                passage["doc_id"], passage["text"], min_words
            )
        ]
        return pa.Table.from_pylist(spans, schema)

    grouped = salted.groupBy("shard", "lane")
    if use_broadcast:
        automata_bc = broadcast(salted.sparkSession, dict(automata.rows.collect()))
        return grouped.applyInArrow(
            lambda passages: match(
                passages, automata_bc.value[passages["shard"][0].as_py()]
            ),
            _MATCHES_SCHEMA,
        )
    replicas = join_lookup(
        automata.rows, salted.select("shard", "lane").distinct(), ["shard"]
    )
    return grouped.cogroup(replicas.groupBy("shard", "lane")).applyInArrow(
        lambda passages, replica: match(passages, replica["automaton"][0].as_py()),
        _MATCHES_SCHEMA,
    )


def _merge_spans(spans: Sequence[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans(texts: pa.Array, matches: pa.Array) -> Columns:
    words = WordSpans.of(texts, CASE_SENSITIVE_TABLE)
    kept_texts = texts.cast(pa.large_binary()).to_pylist()
    removed = [_merge_spans(spans or ()) for spans in matches.to_pylist()]
    for row, spans in enumerate(removed):
        if spans:
            word_offset, byte_offset = words.offsets[row], words.byte_offsets[row]
            cut_starts = [
                words.starts[word_offset + start] - byte_offset for start, _ in spans
            ]
            cut_ends = [
                words.ends[word_offset + end - 1] - byte_offset for _, end in spans
            ]
            kept_texts[row] = b"".join(
                kept_texts[row][a:b]
                for a, b in zip([0, *cut_ends], [*cut_starts, None])
            )
    return {
        "n_words": words.counts,
        "n_removed": [sum(end - start for start, end in spans) for spans in removed],
        "removed": removed,
        "kept_text": kept_texts,
    }
