"""Simple-8b word-aligned encoding (Anh and Moffat 2010) for blocks of token ids, with escapes for large ids.

The top 4 bits of a 64-bit word are its *selector*, which determines how many values are packed into the other 60 bits,
least significant bits first. Each id is stored as id + 1. An id of ``ESCAPE_THRESHOLD`` or more would increase the bit
width of its neighbours, so it is stored as 0 and ``id - ESCAPE_THRESHOLD`` is appended after the block's last id.
Blocks are word-aligned, so they can be decoded independently or in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from evenlend.llm.ragged import Ragged, lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE_THRESHOLD = 2**15 - 1


def encode(blocks: Ragged) -> Ragged:
    """Encode each block of unsigned 32-bit ids as Simple-8b words."""
    is_escaped = blocks.values >= ESCAPE_THRESHOLD
    n_escapes = blocks.sums(is_escaped)
    is_id = _id_mask(blocks.lengths, n_escapes)
    values = np.empty(len(is_id), np.uint32)
    values[is_id] = (blocks.values + 1) * ~is_escaped
    values[~is_id] = blocks.values[is_escaped] - ESCAPE_THRESHOLD

    block_offsets = lengths_to_offsets(blocks.lengths + n_escapes)
    starts, selectors = _choose_words(values, block_offsets)
    words = selectors.astype(np.uint64) << 60
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= values[group_starts + slot].astype(np.uint64) << (slot * width)
        words[word_indices] |= payload
    return Ragged(words, np.searchsorted(starts, block_offsets))


def decode(blocks: Ragged, n_ids: np.ndarray) -> np.ndarray:
    """Decode blocks of Simple-8b words into a flat array of ids, given the number of ids in each block."""
    selectors = (blocks.values >> 60).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = blocks.values[word_indices]
        for slot in range(count):
            values[group_starts + slot] = (payload >> (slot * width)) & (2**width - 1)

    n_escapes = np.diff(starts[blocks.offsets]) - n_ids
    is_id = _id_mask(n_ids, n_escapes)
    ids = values[is_id]
    escaped_indices = np.flatnonzero(ids == 0)
    ids -= 1
    ids[escaped_indices] = values[~is_id] + ESCAPE_THRESHOLD
    return ids


def _id_mask(n_ids: np.ndarray, n_escapes: np.ndarray) -> np.ndarray:
    """Return a mask over the values of all blocks: True for ids, False for the overflow values of escaped ids."""
    return np.repeat(
        np.tile([True, False], len(n_ids)), np.column_stack([n_ids, n_escapes]).ravel()
    )


def _group_by_selector(selectors: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield the word indices, value count and bit width for each selector in use, skipping zero-width selectors."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        yield np.flatnonzero(selectors == selector), int(COUNTS[selector]), int(
            WIDTHS[selector]
        )


def _choose_words(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index in ``values`` and its selector. Packing is greedy and vectorized across blocks."""
    best_selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max, window = values, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        window_max = np.maximum(
            window_max[: window - count], window_max[count - window :]
        )
        window = count
        fits = window_max < 2**width
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits

    chosen_selectors = np.full(len(values), len(COUNTS), np.uint8)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        chosen_selectors[cursors] = selectors = np.maximum(
            best_selectors[cursors], np.searchsorted(-COUNTS, cursors - ends)
        )
        cursors = cursors + COUNTS[selectors]
    starts = np.flatnonzero(chosen_selectors < len(COUNTS))
    return starts, chosen_selectors[starts]
