"""Exact Jaccard similarity self-join of documents over word shingles.

1. Group documents with identical shingle sets into equivalence classes, each with one
   representative.
2. Assign classes to blocks by prefix filtering (Chaudhuri et al., 2006; Wang et al., 2012), so that
   any two similar classes share a block. Most documents are not assigned to any block.
3. Find the similar pairs within each block using a signature tree.
4. Merge the resulting links into connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from stratafit.execution import materialize
from stratafit.llm import ragged
from stratafit.llm.fingerprints import find_shared_fingerprints
from stratafit.llm.frames import (
    Columns,
    bounded_sample,
    document_keys,
    pack_row_struct,
    with_text_results,
)
from stratafit.llm.linking import (
    PairFinder,
    connect_blocks,
    link_blocks,
    with_components,
)
from stratafit.llm.signature_tree import (
    count_common_bits,
    build_shared_token_bitmaps,
    find_similar_pairs,
)
from stratafit.llm.words import LOWER_CASE_TABLE, WordSpans, rolling_hashes
from stratafit.operators.joins import join_lookup

_BOILERPLATE_BITS = 22
_MAX_BOILERPLATE = 50_000
_TEXT_SAMPLE_SIZE = 1000


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard self-join.

    Two documents are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``threshold``.

    The other settings affect only performance, never the result. ``margin`` extends each prefix by
    that fraction of the set size; increase it if most shingles also occur in unrelated documents.
    Each task joins two salt buckets of about ``lane_shingles`` shingles, with every set counted as
    at least 256 shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    margin: float = 0.05
    lane_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.margin < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold lies between margin and 1."
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = WordSpans.of(texts, LOWER_CASE_TABLE)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = ragged.concat_ranges(words.offsets[:-1], counts)
        hashes = rolling_hashes(
            words.hashes(), starts, starts + np.repeat(widths, counts)
        )
        bounds = pairwise(ragged.lengths_to_offsets(counts).tolist())
        return [
            ragged.distinct(hashes[start:end].view(np.int64)) for start, end in bounds
        ]

    def prefix_sizes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and slack, in tokens, for each set size.

        The prefix overlap of two linked sets always exceeds the slack of either set.
        """
        min_overlaps = -(-sizes * self.fraction.numerator // self.fraction.denominator)
        lengths = (
            sizes - min_overlaps + 1 + np.floor(self.margin * sizes).astype(np.int64)
        )
        return lengths, np.floor(self.margin * min_overlaps).astype(np.int32)


def cluster_by_jaccard(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    Text is split on ASCII whitespace and only A-Z are lowercased. ``n_links`` counts the other rows
    with a similarity greater than or equal to the threshold, and ``component_id`` is the smallest
    id in the connected component. Results are exact, barring 64-bit shingle hash collisions.

    A text that is null or has no words has no shingles and no links. A row with a null id has no
    links and a null component. Duplicate rows link to each other, and rows that share an id connect
    their components. Other columns are ignored, and empty input gives an empty result.
    """
    return _cluster_documents(docs, join, link_blocks, partial(_find_new_pairs, join))


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Deduplicate ``docs``, keeping unlinked rows and one row with the smallest id per cluster.

    The clusters match those of :func:`cluster_by_jaccard`. Link counts are not needed here, so
    comparisons between near duplicates already known to be connected are skipped.
    """
    linked = _cluster_documents(
        docs, join, connect_blocks, partial(_find_pairs, join)
    ).filter("n_links > 0")
    clusters = linked.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    clustered = join_lookup(
        docs.select(pack_row_struct(), "doc_id"), clusters, ["doc_id"], "left"
    )
    representatives = clustered.filter("doc_id = component_id").dropDuplicates(
        ["doc_id"]
    )
    return (
        clustered.filter("component_id IS NULL")
        .unionByName(representatives)
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame,
    join: JaccardJoin,
    link_fn: Callable[..., DataFrame],
    find_pairs: PairFinder,
) -> DataFrame:
    keys = [key.alias(name) for name, key in document_keys().items()]
    texts = docs.select(col("doc_id").cast("long").alias("id"), *keys, "text")
    sketches = materialize(_build_sketches(texts, join))
    classes = materialize(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            F.min("row").alias("row"),
        )
    )
    members = materialize(
        _build_block_members(texts, _assign_blocks(sketches, classes), join)
    )
    weight = greatest("n_shingles", lit(256))
    links = link_fn(members, find_pairs, weight, join.lane_shingles)
    return with_components(
        sketches.select("id", "digest", "n_shingles"), classes, links
    ).select(col("id").alias("doc_id"), "n_shingles", "component_id", "n_links")


def _find_boilerplate_shingles(texts: DataFrame, join: JaccardJoin) -> np.ndarray:
    """Return truncated hashes of the most frequent shingles in a sample of the texts.

    These shingles are excluded from prefixes where possible. Prefix filtering is exact under any
    shingle ordering, so the sample affects only performance.
    """
    sample = bounded_sample(texts.select("id", "text"), _TEXT_SAMPLE_SIZE).select(
        "text"
    )
    shingles = _with_shingles(sample, join).select(explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").count().filter("count > 2")
    most_frequent = counts.orderBy(desc("count"), "shingle").limit(_MAX_BOILERPLATE)
    return _truncate_hashes(np.asarray(most_frequent.toArrow()["shingle"]))


def _truncate_hashes(shingles: np.ndarray) -> np.ndarray:
    return shingles & (1 << _BOILERPLATE_BITS) - 1


def _with_shingles(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    return with_text_results(
        texts,
        lambda chunk: {"shingles": join.shingle_sets(chunk)},
        "shingles array<long>",
    )


def _build_sketches(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute each row's unique ``row`` id, set size, digest, prefix and slack (``spare``)."""
    boilerplate = _find_boilerplate_shingles(texts, join)

    def sketch_chunk(chunk: pa.Array) -> Columns:
        is_boilerplate = np.zeros(1 << _BOILERPLATE_BITS, bool)
        is_boilerplate[boilerplate] = True
        shingle_sets = join.shingle_sets(chunk)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        prefix_lengths, slack = join.prefix_sizes(sizes)
        return {
            "n_shingles": sizes,
            "digest": [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ],
            "prefix": [
                shingles[
                    np.argsort(
                        is_boilerplate[_truncate_hashes(shingles)], kind="stable"
                    )[:length]
                ]
                for shingles, length in zip(shingle_sets, prefix_lengths)
            ],
            "spare": slack,
        }

    schema = "n_shingles long, digest binary, prefix array<long>, spare int"
    digest = when(col("id").isNotNull() & (col("n_shingles") > 0), col("digest"))
    sketches = with_text_results(texts, sketch_chunk, schema).drop("text")
    return sketches.withColumns(
        {"digest": digest, "row": monotonically_increasing_id()}
    )


def _assign_blocks(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the candidate classes, each with the ``blocks`` in which it may have a match.

    A prefix token's blocking key is the first class that contains it, so near duplicates share a
    few blocks rather than one per token. Each class skips its ``spare`` most frequent tokens.
    """
    representatives = join_lookup(
        sketches.select("row", "prefix"), classes.select("row"), ["row"]
    )
    fingerprints = representatives.select("row", explode("prefix").alias("fingerprint"))
    rarest_first = sort_array(collect_list(struct("count", "fingerprint", "first")))
    shared_tokens = (
        find_shared_fingerprints(fingerprints, "row")
        .groupBy("row")
        .agg(rarest_first.alias("tokens"))
    )
    block_keys = F.slice(
        "tokens.first", 1, greatest(size("tokens") - col("spare"), lit(0))
    )
    return (
        shared_tokens.join(
            sketches.select("row", "spare", "n_shingles", *document_keys()), "row"
        )
        .filter(size("tokens") > col("spare"))
        .join(classes, "row")
        .withColumn("blocks", array_distinct(block_keys))
        .select(*document_keys(), "digest", "node", "copies", "n_shingles", "blocks")
    )


def _build_block_members(
    texts: DataFrame, blocks: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return one row per class and block, with the class's shingles and ``earlier`` blocks."""
    candidates = join_lookup(texts, blocks, list(document_keys())).dropDuplicates(
        ["digest"]
    )
    return (
        _with_shingles(candidates, join)
        .withColumn("block", explode("blocks"))
        .withColumn("earlier", F.filter("blocks", lambda other: other < col("block")))
        .select(
            "block", "earlier", "digest", "node", "copies", "n_shingles", "shingles"
        )
    )


def _find_pairs(join: JaccardJoin, met: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return find_similar_pairs(*ragged.from_lists(met["shingles"]), join.fraction)


def _find_new_pairs(join: JaccardJoin, met: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs among the block members in ``met`` that share no earlier block."""
    left, right = _find_pairs(join, met)
    earlier_bitmaps = build_shared_token_bitmaps(*ragged.from_lists(met["earlier"]))
    is_new = count_common_bits(earlier_bitmaps, left, right) == 0
    return left[is_new], right[is_new]
