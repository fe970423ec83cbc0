import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.llm.decontamination import BenchmarkIndex, find_contamination
from stratafit.llm.edit_search import find_best_alignments
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_words,
    table,
)

ITEM_SCHEMA = "item_id long, text string"
WORD_LISTS = st.lists(st.integers(1, 3), min_size=1, max_size=8)


def compute_edit_distances(item, words, free_start=False):
    """Return the Levenshtein distance from ``item`` to each prefix of ``words``.

    With ``free_start``, leading words can be skipped at no cost.
    """
    row = [0 if free_start else n for n in range(len(words) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for n, word in enumerate(words):
            row.append(
                min(prev_row[n] + (word != item_word), prev_row[n + 1] + 1, row[-1] + 1)
            )
    return row


@settings(deadline=None)
@given(WORD_LISTS, WORD_LISTS)
def test_best_alignment_minimizes_edit_distance(item, region):
    edits, start, end = find_best_alignments(np.array([item]), np.array([region]))[:, 0]
    assert edits == min(compute_edit_distances(item, region, free_start=True))
    assert edits == compute_edit_distances(item, region[start:end])[-1]


def test_search_meets_target_recall_without_false_positives():
    rng = random.Random(0)
    vocabulary = generate_words(rng, 30)
    items = [rng.choices(vocabulary, k=rng.randint(8, 50)) for _ in range(12)]
    texts = [
        rng.choices(vocabulary, k=rng.randrange(9))
        + apply_random_edits(rng, item, len(item) // 5 + extra_edits)
        + rng.choices(vocabulary, k=rng.randrange(9))
        for item in items
        for extra_edits in [0] * 12 + [1, 3, 9]
    ]
    benchmark = pa.table({"item_id": range(12), "text": list(map(" ".join, items))})
    matches = BenchmarkIndex.of(benchmark, 0.2, 0.98).search(
        pa.array(map(" ".join, texts))
    )
    actual = {
        (text_idx, match[0])
        for text_idx, text_matches in enumerate(matches)
        for match in text_matches
    }
    expected = {
        (text_idx, item_id)
        for text_idx, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if min(compute_edit_distances(item, words, free_start=True)) <= len(item) // 5
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
    for words, text_matches in zip(texts, matches):
        for item_id, edits, start, end in text_matches:
            assert edits == compute_edit_distances(items[item_id], words[start:end])[-1]


def test_handles_edge_cases_with_sharded_benchmark(spark):
    rng = random.Random(1)
    first = generate_words(rng, 20)
    second = generate_words(rng, 40)
    filler = generate_words(rng, 50_000)
    items = [(1, " ".join(first))] * 2 + [(None, " ".join(second))]
    items += [(3, None), (4, "?!"), (5, "zzz")]
    expected = {
        ",\n".join(first).upper(): [(1, 0, 0, 20)],
        " ".join(filler + first + first + second[:-2]): [
            (None, 2, 50_040, 50_078),
            (1, 0, 50_000, 50_020),
        ],
        " ".join(first[:10]): [],
        " ".join(first[10:]): [],
        "Zzz.": [(5, 0, 0, 1)],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    docs_df = table(spark, [(None, text) for text in expected] * 2)
    rows = find_contamination(
        docs_df, table(spark, items, ITEM_SCHEMA), shard_bytes=130
    ).collect()
    assert [row.matches for row in rows] == [*expected.values()] * 2
    assert all(row.contaminated == bool(row.matches) for row in rows)
    assert_extra_columns_preserved(rows[0], "matches")


def test_empty_inputs_produce_no_matches(spark):
    docs_df = table(spark, [(1, "some text")])
    benchmark_df = table(spark, [(1, "some text")], ITEM_SCHEMA)
    assert not find_contamination(docs_df, benchmark_df.limit(0)).first().contaminated
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
