import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafit.llm.language import (
    CrossParser,
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpora import assert_extra_columns_preserved, table

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us", "cc": "жи ла то ру не"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def text(rng, language, n_words):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    class_sizes = {"aa": 300, "bb": 12, "cc": 30}
    rows = [
        (n, text(rng, lang, 30), lang)
        for lang, size in class_sizes.items()
        for n in range(size)
    ]
    rows += [rows[0]] * 150 + [(1, None, "dd"), (2, "123", "ee"), (None, "kalo", None)]
    return fit_language_identifier(
        table(spark, rows, LABELLED_SCHEMA), texts_per_language=100
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=30), st.text("abcd", min_size=1, max_size=30)
)
def test_cross_parser_uses_greedy_longest_match(reference, query):
    expected_starts = [0]
    for end in range(1, len(query)):
        if query[expected_starts[-1] : end + 1] not in reference:
            expected_starts.append(end)
    block = np.frombuffer(query.encode(), np.uint8)[:, None]
    parser = CrossParser.of(reference.encode())
    assert np.flatnonzero(parser.phrase_starts(block)).tolist() == expected_starts


def test_classifies_held_out_texts_despite_class_imbalance(spark, identifier):
    rng = random.Random(1)
    rows = [
        (n, text(rng, lang, 6).upper(), lang) for lang in SYLLABLES for n in range(30)
    ]
    rows.append((0, f"{text(rng, 'aa', 5000)} {text(rng, 'bb', 30_000)}", "bb"))
    predictions = identify_languages(
        table(spark, rows, LABELLED_SCHEMA), identifier
    ).collect()
    assert list(identifier.parsers) == list(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(0.5 < row.score <= 1 for row in predictions)
    assert_extra_columns_preserved(predictions[0], "score")


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = [(None, value) for value in (None, "", "", " \n", "12 + 3 😀")]
    predictions_df = identify_languages(table(spark, rows), identifier).select(
        "lang_pred", "score"
    )
    assert predictions_df.collect() == [("und", 0)] * 5


def test_ties_are_broken_alphabetically():
    predictions = LanguageIdentifier.of({"y": "same", "x": "same"}).predict(
        pa.array(["seam"])
    )
    assert (predictions["lang_pred"][0], predictions["score"][0]) == ("x", 0.5)


def test_empty_training_set_predicts_undetermined(spark):
    empty_identifier = fit_language_identifier(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "kalo")]), empty_identifier)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(table(spark, []), empty_identifier).collect() == []
