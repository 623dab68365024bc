"""Vectorized 64-bit hashing of words and n-grams over a slice of texts.

Operators compare hashes instead of strings. Two distinct words or n-grams collide with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenlend.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Sentinel token marking the start and end of a text.
BOUNDARY = 0

# Hashing makes many passes over the data, so keep batches small enough to fit in the CPU cache.
_BATCH_ROWS = 2**13

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OTHER_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes every input bit into all 64 output bits."""
    keys = keys ^ (keys >> 30)
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


def _hash_in_batches(
    hash_rows: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply ``hash_rows`` to the columns in batches and return one hash per row."""
    hashes = np.empty(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _BATCH_ROWS):
        rows = slice(start, start + _BATCH_ROWS)
        hashes[rows] = hash_rows(*(column[rows] for column in columns))
    return hashes


class Spans(NamedTuple):
    """Byte ranges of the words in a batch of texts. The spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(cls, texts: Ragged, is_word_byte: np.ndarray) -> Spans:
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashed(self) -> Ragged:
        """Hash each span by combining its 8-byte blocks with their distances from the end of the span."""
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.texts.values), "<u8", padded, strides=(1,))

        def hash_blocks(block_starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            n_remaining = (ends - block_starts).view(np.uint64)
            return mix64(
                (windows[block_starts] << (64 - 8 * np.minimum(n_remaining, 8)))
                + n_remaining * _HASH_MULTIPLIER
            )

        hashes = _hash_in_batches(hash_blocks, self.starts, self.ends)
        long_spans = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_spans]
        ends = self.ends[long_spans]
        n_extra_blocks = (ends - starts - 1) >> 3
        extra_hashes = _hash_in_batches(
            hash_blocks,
            np.repeat(starts, n_extra_blocks) + 8 * concat_ranges(1, n_extra_blocks),
            np.repeat(ends, n_extra_blocks),
        )
        hashes[long_spans] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return Ragged(hashes, self.offsets)


def _to_terminated_bytes(texts: pa.Array) -> Ragged:
    """Convert texts to bytes, appending a space to each so that words never cross text boundaries."""
    return Ragged.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Lowercase A-Z and split the texts on ASCII whitespace."""
    lowered = _to_terminated_bytes(pc.ascii_lower(texts))
    data = lowered.values
    return Spans.of_runs(
        lowered, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def extract_alphanumeric_words(texts: pa.Array) -> Spans:
    """Extract lowercased runs of Unicode letters and digits, preserving character positions."""
    lowered = _to_terminated_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
    )
    data = lowered.values
    return Spans.of_runs(
        lowered, (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
    )


def build_ngrams(tokens: Ragged, n: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token as ``n`` columns, left-padding each text with ``BOUNDARY``."""
    text_starts = tokens.offsets[:-1][tokens.lengths > 0]
    columns = [tokens.values]
    for _ in range(n - 1):
        previous_tokens = np.roll(columns[0], 1)
        previous_tokens[text_starts] = BOUNDARY
        columns.insert(0, previous_tokens)
    return columns


def ngram_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return one hash key per n-gram."""
    return extend_ngram_keys(context_keys(columns), columns[-1])


def context_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the ``ngram_keys`` of the n-grams without their last word. The empty context has key 0."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns[:-1]:
        keys = extend_ngram_keys(keys, column)
    return keys


def extend_ngram_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams after appending one word to each."""
    return _hash_in_batches(
        lambda key, word: mix64((key + 1) * _HASH_MULTIPLIER + word),
        keys,
        words.view(np.uint64),
    )
