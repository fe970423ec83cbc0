import random
from collections import Counter

import pytest

from stratafit.llm import passage_routing
from stratafit.llm.substrings import remove_repeated_passages
from stratafit.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_words,
    table,
)

WINDOW = 12


def make_corpus():
    rng = random.Random(1)
    base_doc = generate_words(rng, 200)
    shared_passage = generate_words(rng, 15)
    long_doc = generate_words(rng, 6000)
    word_lists = [
        *(apply_random_edits(rng, base_doc, n_edits) for n_edits in range(12)),
        *(
            generate_words(rng, rng.randrange(20))
            + shared_passage
            + generate_words(rng, 5)
            for _ in range(20)
        ),
        *(rng.choices("ab", k=150) for _ in range(10)),
        *(base_doc[30 : 30 + n] for n in (WINDOW - 1, WINDOW)),
        [word.upper() for word in base_doc],
        generate_words(rng, 20) * 3,
        ["again"] * 30,
        ["again"] * 70,
        long_doc,
        apply_random_edits(rng, long_doc, 3),
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-20, 500), len(texts)), texts))
    new_text = " ".join(generate_words(rng, 40))
    duplicate_id_rows = [
        (600, new_text),
        (600, f"{new_text} more"),
        (600, texts[0]),
        (601, new_text),
    ]
    return [*rows, *rows[:2], *duplicate_id_rows, (None, texts[0]), (None, None)]


def brute_force_deduplicate(rows):
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        words = text.encode().split()
        for start in range(len(words) - WINDOW + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + WINDOW]), doc_id)
    for doc_id, text in rows:
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - WINDOW + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(words[start : start + WINDOW])] < doc_id
            ):
                removed_indices.update(range(start, start + WINDOW))
        yield doc_id, len(words), len(removed_indices), tuple(
            w for i, w in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 24, 0], ids=["broadcast", "shuffled"])
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(passage_routing, "MAX_PASSAGE_WINDOWS", 100)
    rows = make_corpus()
    actual = remove_repeated_passages(
        table(spark, rows), WINDOW, 100, broadcast_bytes
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.kept_text or "").encode().split()),
        )
        for row in actual
    ) == Counter(brute_force_deduplicate(rows))
    assert all(row.kept_text == row.text for row in actual if not row.removed)
    assert_extra_columns_preserved(actual[0], "removed", "n_words")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
