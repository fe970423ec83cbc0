import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stratafit.execution import create_local_df
from stratafit.llm.automaton import SuffixAutomaton
from stratafit.llm.components import connected_components
from stratafit.llm.frames import bounded_sample, with_salt_buckets
from stratafit.llm.words import (
    CASE_SENSITIVE_TABLE,
    WordSpans,
    iter_text_chunks,
    rolling_hashes,
)
from tests.llm.corpora import reference_connected_components

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=40)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \t\x0b ", max_size=40), min_size=1))
def test_word_counts_and_hashes_match_bytes_split(texts):
    words = WordSpans.of(
        pa.array(["skipped", *texts], pa.string())[1:], CASE_SENSITIVE_TABLE
    )
    tokenized = [(text or "").encode().split() for text in texts]
    tokens = sum(tokenized, [])
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, tokenized))
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_rolling_hashes_are_position_independent():
    word_hashes = WordSpans.of(
        pa.array(["a b c b a a b c"]), CASE_SENSITIVE_TABLE
    ).hashes()
    ngram_hashes = rolling_hashes(word_hashes, np.arange(6), np.arange(6) + 3).tolist()
    assert ngram_hashes[0] == ngram_hashes[5] and len(set(ngram_hashes)) == 5


def test_chunking_does_not_split_texts():
    texts = pa.array(["aaaa", None, "b" * 50, "c", "d"])
    assert list(iter_text_chunks(texts, 10)) == [slice(0, 3), slice(3, 5)]


@settings(deadline=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS, st.integers(0, 40))
def test_matching_statistics_return_longest_matches_in_prefix(
    reference, query, prefix_length
):
    prefix = bytes(reference[:prefix_length])
    expected = [
        max(n for n in range(end + 1) if bytes(query[end - n : end]) in prefix)
        for end in range(1, len(query) + 1)
    ]
    assert (
        list(SuffixAutomaton.of(reference).matching_statistics(query, prefix_length))
        == expected
    )


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(-5, 25), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (7, 7),
        (50, 99),
    ]
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_salting_spreads_hot_key_evenly_across_buckets(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    salted_rows = (
        with_salt_buckets(df, "key", lit(1), 100, by="id")
        .select("key", "lane")
        .collect()
    )
    bucket_sizes = Counter(salted_rows)
    assert (
        len(salted_rows) == 3000
        and len(bucket_sizes) == 2010
        and max(bucket_sizes.values()) < 140
    )


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    df = spark.range(1000).selectExpr("id", "id < 5 AS is_rare")
    input_dfs = (df, df.coalesce(1))
    first, second = (
        set(bounded_sample(input_df, 20, "is_rare").collect()) for input_df in input_dfs
    )
    assert first == second and Counter(row.is_rare for row in first) == {
        True: 5,
        False: 20,
    }
