"""Batch text tokenization that caches token ids to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stratafit.functions.arrays import iter_slices
from stratafit.llm import ragged
from stratafit.llm.words import SPACE, unflatten_bytes, flatten_bytes, hash_spans

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 800_000
MAX_CACHED_BYTES = 32 << 20

_SLOTS_PER_WORD = 3
_WORDS_PER_CALL = 512

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordCache:
    """A fixed-size cache from words to token ids, backed by flat arrays and cleared when full.

    Words and their ids are interleaved in one binary array, starting with the empty word. Each
    hash slot points to the last word written to it, so a collision only causes a cache miss.
    """

    def __init__(
        self, n_words: int = MAX_CACHED_WORDS, n_bytes: int = MAX_CACHED_BYTES
    ) -> None:
        self._slots = np.zeros(_SLOTS_PER_WORD * n_words, np.int32)
        self._data = np.empty(n_bytes, np.uint8)
        self._offsets = np.zeros(2 * n_words + 3, np.int64)
        self._n_cells = 2

    def get(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, or null on a cache miss."""
        cells = unflatten_bytes(self._data, self._offsets[: self._n_cells + 1])
        indices = self._slots[self._slot_numbers(words)]
        is_miss = pc.not_equal(cells.take(indices), words).to_numpy(False)
        return cells.take(pa.array(indices + 1, mask=is_miss))

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache the words and their token ids, unless the batch exceeds the total capacity."""
        interleaved = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = flatten_bytes(pa.concat_arrays([words, ids]).take(interleaved))
        if not self._has_room(data, offsets):
            self._slots[:], self._n_cells = 0, 2
        if self._has_room(data, offsets):
            first_cell = self._n_cells
            byte_offset = self._offsets[self._n_cells]
            self._n_cells += 2 * len(words)
            self._data[byte_offset : byte_offset + len(data)] = data
            self._offsets[first_cell : self._n_cells + 1] = byte_offset + offsets
            self._slots[self._slot_numbers(words)] = np.arange(
                first_cell, self._n_cells, 2
            )

    def _has_room(self, data: np.ndarray, offsets: np.ndarray) -> bool:
        free_bytes = len(self._data) - self._offsets[self._n_cells]
        return len(data) <= free_bytes and self._n_cells + len(offsets) <= len(
            self._offsets
        )

    def _slot_numbers(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        return hash_spans(data, offsets[:-1], offsets[1:]) % len(self._slots)


class TextEncoder:
    """Encode texts to the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Byte-level BPE never merges across the whitespace before a word, so texts are split there and
    the words are looked up in a bounded cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @classmethod
    def from_file(cls, path: str) -> TextEncoder:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        data, offsets = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        if self._splits_at_words:
            spaces = np.flatnonzero((data[:-1] == SPACE) | (data[:-1] == ord("\n")))
            is_split[
                spaces[self._starts_word[data[spaces + 1]] & ~is_split[spaces + 1]]
            ] = True
        splits = np.flatnonzero(is_split)
        parts = unflatten_bytes(data, splits).dictionary_encode()
        encode = self._encode_words if self._splits_at_words else self._encode_texts
        ids, id_offsets = flatten_bytes(encode(parts.dictionary).take(parts.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(splits, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            _decode_strings(texts), add_special_tokens=False
        )
        encoded = [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        return pa.array(encoded, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cached_ids = self._cache.get(words)
        if not cached_ids.null_count:
            return cached_ids
        missing = words.filter(cached_ids.is_null())
        batches = iter_slices(len(missing), _WORDS_PER_CALL)
        new_ids = pa.concat_arrays(
            [self._tokenize_words(missing[batch]) for batch in batches]
        )
        self._cache.add(missing, new_ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize all words in one call, recovering word boundaries from token byte lengths."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [_decode_strings(words)], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        byte_offsets = ragged.lengths_to_offsets(self._token_bytes[ids])
        word_bounds = np.searchsorted(byte_offsets, flatten_bytes(words)[1])
        return unflatten_bytes(ids.view(np.uint8), word_bounds * ID_TYPE.itemsize)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_words(self) -> bool:
        config = json.loads(self.definition)
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        plain_added_tokens = all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
        return (
            byte_level.items() <= (config["pre_tokenizer"] or {}).items()
            and config["normalizer"] is None
            and plain_added_tokens
        )

    @cached_property
    def _starts_word(self) -> np.ndarray:
        """Mask of the byte values that cannot start whitespace or an added token."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        mask = np.arange(256) > SPACE
        mask[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(ord(token.content[0]) for token in added_tokens),
            ]
        ] = False
        return mask

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _decode_strings(values: pa.Array) -> list[str]:
    return values.cast(pa.large_string()).to_numpy(False).tolist()
