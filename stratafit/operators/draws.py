"""Deterministic hash-based sampling with exact rank cutoffs and no global sort.

A row's sampling key is the MD5 digest of a seed, the ordering's name and the row's id. Taking the
first n rows only requires the n-th smallest key. Counting keys by prefix finds it in a few
aggregations, after which the sample is a simple filter in the scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat, lit, md5, substring

from stratafit.execution import create_local_df
from stratafit.sources.schemas import to_ddl

DEFAULT_SEED = 42
DIGEST_DIGITS = 32
DIGITS_PER_SCAN = 2

# Full keys are collected once every target prefix matches at most this many.
MAX_COLLECTED_KEYS = 1024

GroupKey = tuple
GroupSizes = Mapping[GroupKey, int]


def sampling_key(order_name: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the hash that rows are sorted by in the named pseudorandom ordering."""
    return md5(concat(lit(f"{seed}:{order_name}:"), col("text_id").cast("string")))


def key_at_quantile(fraction: float) -> str:
    """Return a threshold that approximately ``fraction`` of all sampling keys fall below."""
    return (
        f"{int(fraction * 16**DIGEST_DIGITS):0{DIGEST_DIGITS}x}"
        if fraction < 1
        else "g"
    )


@dataclass(frozen=True)
class Cutoffs:
    """Each group's size and sampling key at each requested rank. Rank 0 maps to an empty string."""

    sizes: GroupSizes
    keys: Mapping[GroupKey, list[str]]


class _PrefixSearch(NamedTuple):
    """Search state: the target key has rank ``rank`` among the ``size`` keys with ``prefix``."""

    prefix: str
    rank: int
    size: int


def find_cutoffs(
    draws: DataFrame,
    ranks_for: Callable[[GroupSizes], Mapping[GroupKey, Sequence[int]]],
    max_listed: int = MAX_COLLECTED_KEYS,
) -> Cutoffs:
    """Find the keys at the given ranks of the ``draw`` column, grouped by all other columns.

    ``ranks_for`` maps the group sizes to the 1-based ranks to look up. Groups are tasks, classes
    and splits, so their cardinality does not grow with the table.
    """
    counts = _count_by_prefix(draws, 0, DIGITS_PER_SCAN)
    sizes = {
        group: sum(n for _, n in prefix_counts)
        for (group, _), prefix_counts in counts.items()
    }
    searches = {
        group: [_PrefixSearch("", rank, 0) for rank in ranks]
        for group, ranks in ranks_for(sizes).items()
    }
    prefix_len = DIGITS_PER_SCAN
    while True:
        searches = {
            group: [
                _narrow_search(search, counts[group, search.prefix])
                for search in group_searches
            ]
            for group, group_searches in searches.items()
        }
        target_prefixes = {
            (*g, search.prefix): search.size
            for g in searches
            for search in searches[g]
            if search.rank
        }
        if prefix_len == DIGEST_DIGITS or not target_prefixes:
            return Cutoffs(
                sizes, {g: [search.prefix for search in searches[g]] for g in searches}
            )
        next_len = (
            DIGEST_DIGITS
            if max(target_prefixes.values()) <= max_listed
            else prefix_len + DIGITS_PER_SCAN
        )
        counts = _count_by_prefix(
            _filter_by_prefix(draws, list(target_prefixes), prefix_len),
            prefix_len,
            next_len,
        )
        prefix_len = next_len


def _narrow_search(
    search: _PrefixSearch, prefix_counts: list[tuple[str, int]]
) -> _PrefixSearch:
    rank = search.rank
    for prefix, size in sorted(prefix_counts):
        if 0 < rank <= size:
            return _PrefixSearch(prefix, rank, size)
        rank -= size
    return search


def _count_by_prefix(
    draws: DataFrame, parent_len: int, prefix_len: int
) -> dict[tuple, list]:
    """Count rows per ``prefix_len``-digit prefix, keyed by group and first ``parent_len`` digits."""
    truncated_df = draws.withColumn("draw", substring("draw", 1, prefix_len))
    counts_table = (
        truncated_df.groupBy(*_get_group_columns(draws), "draw").count().toArrow()
    )
    counts = defaultdict(list)
    for *group, prefix, size in zip(*counts_table.to_pydict().values()):
        counts[tuple(group), prefix[:parent_len]].append((prefix, size))
    return counts


def _filter_by_prefix(
    draws: DataFrame, target_prefixes: list[tuple], prefix_len: int
) -> DataFrame:
    columns = {**_get_group_columns(draws), "prefix": "string"}
    prefixes_df = create_local_df(draws.sparkSession, target_prefixes, to_ddl(columns))
    return (
        draws.withColumn("prefix", substring("draw", 1, prefix_len))
        .join(broadcast(prefixes_df), list(columns), "left_semi")
        .drop("prefix")
    )


def _get_group_columns(draws: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in draws.dtypes if name != "draw"}
