"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The
phrase count times the log of the reference length estimates the number of bits needed to encode
the text in that language. The language with the shortest code length is predicted.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from stratafit.execution import broadcast, collect_bounded
from stratafit.llm import ragged
from stratafit.llm.automaton import SuffixAutomaton
from stratafit.llm.frames import Columns, bounded_sample, with_text_results
from stratafit.llm.words import build_translation_table, flatten_bytes
from stratafit.operators.ranking import top_k_per_group

UNDETERMINED = "und"

# Block size for vectorized parsing. Phrases never cross a block boundary.
TEXT_BLOCK_BYTES = 256

_EXCERPT_CHARS = 128
_LETTERS_ONLY = build_translation_table(
    string.whitespace + string.punctuation + string.digits, True
)


@dataclass(frozen=True)
class CrossParser:
    """Greedy phrase parser backed by the suffix automaton of one reference text.

    ``moves`` holds the automaton's transitions as (source state, byte, target state) rows.
    """

    moves: np.ndarray
    n_states: int
    bits_per_phrase: float

    @classmethod
    def of(cls, reference: bytes) -> CrossParser:
        states = SuffixAutomaton.of(reference).moves
        transitions = [
            (state, *edge)
            for state, edges in enumerate(states)
            for edge in edges.items()
        ]
        return cls(
            np.array(transitions, np.int32), len(states), np.log2(len(reference) + 1)
        )

    @cached_property
    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte-to-column mapping and the flattened (state, column) transition table.

        Each entry is twice the row offset of the next state, plus one if a new phrase starts.
        """
        sources, symbols, targets = self.moves.T
        alphabet = ragged.distinct(symbols)
        width = len(alphabet) + 1
        columns = np.zeros(256, np.int32)
        columns[alphabet] = np.arange(1, width)
        table = np.ones((self.n_states, width), np.int32)
        from_root = sources == 0
        table[:, columns[symbols[from_root]]] = 2 * width * targets[from_root] + 1
        table[sources[~from_root], columns[symbols[~from_root]]] = (
            2 * width * targets[~from_root]
        )
        return columns, table.ravel()

    def phrase_starts(self, blocks: np.ndarray) -> np.ndarray:
        """Return a mask of phrase starts for ``blocks``, which has one column per block of bytes.

        A byte that does not occur in the reference forms its own phrase.
        """
        columns, table = self._transitions
        steps = columns[blocks]
        row_offsets = np.zeros(blocks.shape[1], np.int32)
        for step in steps:
            step[:] = table.take(row_offsets + step)
            row_offsets = step >> 1
        return (steps & 1).astype(bool)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one cross-parser per language, in alphabetical order."""

    parsers: Mapping[str, CrossParser]

    @classmethod
    def of(cls, references: Mapping[str, str]) -> LanguageIdentifier:
        normalized = {
            lang: _normalize_texts(pa.array([text]))[0]
            for lang, text in sorted(references.items())
        }
        return cls(
            {lang: CrossParser.of(data.tobytes()) for lang, data in normalized.items()}
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Estimate the code length in bits of each full text, with one row per language."""
        data, offsets = _normalize_texts(texts)
        n_blocks = -(-np.diff(offsets) // TEXT_BLOCK_BYTES)
        text_indices = ragged.parent_indices(n_blocks)
        starts = offsets[text_indices] + TEXT_BLOCK_BYTES * ragged.concat_ranges(
            0, n_blocks
        )
        positions = starts + np.arange(TEXT_BLOCK_BYTES)[:, None]
        blocks = data.take(positions, mode="clip")
        in_bounds = positions < offsets[text_indices + 1]
        block_offsets = ragged.lengths_to_offsets(n_blocks)
        return np.stack(
            [
                parser.bits_per_phrase
                * ragged.segment_sums(
                    (parser.phrase_starts(blocks) & in_bounds).sum(axis=0),
                    block_offsets,
                )
                for parser in self.parsers.values()
            ]
        )

    def predict(self, texts: pa.Array) -> Columns:
        if not self.parsers:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        bits = self.code_lengths(texts)
        predictions = np.array(list(self.parsers))[bits.argmin(axis=0)]
        posteriors = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        has_letter = np.asarray(
            pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        )
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, posteriors, 0.0),
        }


def fit_language_identifier(
    docs: DataFrame,
    texts_per_language: int = 1000,
    reference_chars: int = 1 << 16,
    max_languages: int = 64,
) -> LanguageIdentifier:
    """Fit an identifier for every non-null ``lang`` that has a ``text`` containing a letter.

    Each language's reference text has at most ``reference_chars`` characters. It is built from
    distinct excerpts drawn from across a sample of ``texts_per_language`` texts, so that neither
    long texts nor duplicates dominate. Each worker needs about 15 MB per language. Raises an error
    if there are more than ``max_languages`` languages.
    """
    labelled = docs.select("lang", "text").filter("lang IS NOT NULL")
    sample = bounded_sample(
        labelled.filter(col("text").rlike(r"\pL")), texts_per_language, "lang"
    )
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_EXCERPT_CHARS}}}"), 0)
    excerpts = sample.select("lang", explode(chunks).alias("excerpt")).distinct()
    n_excerpts = max(reference_chars // _EXCERPT_CHARS, 1)
    references = (
        top_k_per_group(excerpts, ["lang"], [xxhash64("excerpt")], n_excerpts, "place")
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("excerpt")), ""))
    )
    return LanguageIdentifier.of(
        dict(collect_bounded(references, max_languages, "languages"))
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and its probability ``score``.

    Rows are classified independently, without a shuffle, and ties are broken alphabetically. A text
    that is null or has no letters gets ``und`` with a score of 0, as do all texts if the identifier
    has no languages. Other columns pass through.
    """
    broadcast_identifier = broadcast(docs.sparkSession, identifier)
    return with_text_results(
        docs,
        lambda texts: broadcast_identifier.value.predict(texts),
        "lang_pred string, score double",
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and replace ASCII digits, punctuation and whitespace with spaces.

    Returns the flattened bytes and the offsets of each text.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    return np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8), offsets
