"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stratafit.execution import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "naïve 😀 Ünï code\x0bwords\x00",
    "x" * 100_000,
]

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    row results digest score block lane _lane count first shard passage start end value kind
    matches removed row_key id_key n_words length part rank draw place capture source
""".split()


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstuv"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        pos, [new_word] = rng.randrange(len(edited)), generate_words(rng, 1)
        edited[pos : pos + 1] = rng.choice([[new_word], [new_word, edited[pos]], []])
    return edited


def table(
    spark: SparkSession, rows: Iterable, ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to expose name collisions."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return create_local_df(spark, rows, ddl).coalesce(3).withColumns(extra_columns)


def assert_extra_columns_preserved(row: object, *overwritten: str) -> None:
    assert all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in overwritten
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
