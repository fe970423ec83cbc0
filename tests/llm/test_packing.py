import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratafit.llm.packing import assemble_sequences, pack_documents
from stratafit.llm.packing_plan import (
    enumerate_combinations,
    plan_slots,
    solve_repeat_counts,
)
from stratafit.llm.tokenization import TextEncoder, WordCache, default_tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t\r'.é—😀  　\x1c\x85",
    "'s",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return TextEncoder.from_file(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_encoder_memory_does_not_grow_with_new_words():
    rng = random.Random(0)
    encoder = TextEncoder.from_file(default_tokenizer_file())
    texts = pa.array([" ".join(generate_words(rng, 500)) for _ in range(100)])
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 100_000


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", min_size=1, max_size=6), min_size=1, unique=True))
)
def test_full_cache_evicts_words_but_never_returns_wrong_ids(batches):
    cache = WordCache(n_words=4, n_bytes=40)
    for batch in batches:
        words = pa.array(batch, pa.large_binary())
        ids = pa.array([2 * word.upper() for word in batch], pa.large_binary())
        before = cache.get(words).to_pylist()
        cache.add(words, ids)
        after = cache.get(words).to_pylist()
        assert all(
            {*cached} <= {expected, None}
            for expected, *cached in zip(ids.to_pylist(), before, after)
        )
        assert any(after) == (len(batch) <= 4 and 3 * len("".join(batch)) <= 40)


def test_packed_chunks_reconstruct_documents_and_fill_sequences(spark):
    rng, sequence_length = random.Random(0), 64
    texts = [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(400)]
    rows = list(enumerate(texts + [texts[1]] * 200 + EDGE_CASE_TEXTS))
    packed_df = pack_documents(
        table(spark, rows), default_tokenizer_file(), sequence_length
    )
    chunks = packed_df.collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())

    documents = defaultdict(list)
    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(documents[chunk.doc_id])
        assert 4 * chunk.length == len(chunk.ids) > 0
        documents[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert documents == {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in rows
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        assert chunk.doc_tokens == len(documents[chunk.doc_id])
        sequences[chunk.sequence_id] += chunk.ids
    assert sorted(sequences) == list(
        range(-(-sum(map(len, documents.values())) // sequence_length))
    )
    for row in assemble_sequences(packed_df, sequence_length).collect():
        n_ids = (
            sum(row.lengths) if sum(row.lengths).bit_count() == 1 else sequence_length
        )
        assert row.ids == sequences[row.sequence_id].ljust(4 * n_ids, b"\0")
        assert len(row.ids) <= 4 * sequence_length


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(1, "one"), (1, "one"), (None, None)]
    packed_df = pack_documents(table(spark, rows), default_tokenizer_file())
    placements_df = packed_df.select(
        "doc_id", "length", "sequence_id", "offset"
    ).orderBy("offset")
    assert placements_df.collect() == [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)]


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(table(spark, []), default_tokenizer_file()).collect() == []


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), min_size=2, max_size=24))
def test_repeat_counts_are_optimal_and_slots_have_no_gaps_or_overlaps(counts):
    histogram = np.array([0, *counts])
    combinations = enumerate_combinations(histogram)
    length_counts = (combinations[:, :, None] == np.arange(1, len(histogram))).sum(
        axis=1
    )
    repeats = solve_repeat_counts(combinations, histogram)
    neg_gradient = length_counts @ (histogram[1:] - repeats @ length_counts)
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 2e-3).all()
        and (abs(neg_gradient * repeats) < 1e-4).all()
    )

    slots = sorted(plan_slots(histogram))
    covered_positions = []
    for length, count in enumerate(histogram):
        for rank in range(count):
            slot = max(s for s in slots if s.length == length and s.first_rank <= rank)
            position = slot.position + (rank - slot.first_rank) * slot.stride
            covered_positions += range(position, position + length)
    assert sorted(covered_positions) == list(range(len(covered_positions)))


def test_lengths_that_fill_sequences_exactly_are_not_split():
    histogram = np.bincount([5, 3, 2] * 70 + [6, 4] * 30 + [4, 3, 3] * 11, minlength=11)
    assert {slot.stride for slot in plan_slots(histogram)} == {10}
