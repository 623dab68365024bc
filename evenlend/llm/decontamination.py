"""Detect benchmark items in training documents, including edited or reworded copies.

Every n-gram of an item is a *seed*, regardless of frequency. A single scan matches document n-grams against the seeds
and aligns the passage around the hits with the item using Smith-Waterman. Passages are pruned when an upper bound on
their score rules out a match. Results for one document never depend on other documents. Word comparison ignores case
and punctuation. Document text is not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from evenlend.llm.frames import hash_bucket, total_text_bytes
from evenlend.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from evenlend.llm.tasks import Columns, WorkerSingleton, flat_map_texts
from evenlend.llm.words import ngram_keys, build_ngrams, extract_alphanumeric_words
from evenlend.runtime import fetch_bounded, spread

MATCH, MISMATCH, GAP = 2, -1, -1

# Benchmark bytes per broadcast. Larger benchmarks are processed in chunks, which does not affect the result.
BENCHMARK_CHUNK_BYTES = 16 * 2**20

_MATCH_SCHEMA = "item_id long, score long, similarity double, start long, end long"


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds: a passage must reach ``min_similarity`` or the score of ``min_words`` verbatim words."""

    seed_words: int = 3
    min_similarity: float = 0.4
    min_words: int = 25


class Alignment(NamedTuple):
    """The score of a local alignment and its exclusive end position in each sequence."""

    score: int
    item_end: int
    passage_end: int


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    portion_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of a ``docs`` row and a ``benchmark`` item (``item_id``, ``text``).

    Columns are ``doc_id``, ``item_id``, the best alignment's ``score`` (the first on ties), ``similarity`` (the score
    relative to a verbatim copy), and the passage's ``start`` and ``end`` in code points. Null IDs are preserved and
    benchmark items are deduplicated. Texts and items shorter than ``rule.seed_words`` never match.
    """
    docs = spread(docs.select("doc_id", "text"))
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where(length("text") > 0)
        .distinct()
    )
    n_chunks = max(math.ceil(total_text_bytes(items) / portion_bytes), 1)
    chunks = (
        items.where(hash_bucket(n_chunks, "item_id", "text") == bucket)
        for bucket in range(n_chunks)
    )
    matches = (
        _find_matches(docs, fetch_bounded(chunk, portion_bytes, "items"), rule)
        for chunk in chunks
    )
    return reduce(DataFrame.union, matches)


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Compute the best local alignment row by row, using a cumulative maximum to handle gaps within a row."""
    best = Alignment(0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[end := row.argmax()] > best.score:
            best = Alignment(int(row[end]), item_end, int(end))
    return best


def _find_matches(docs: DataFrame, items: pa.Table, rule: MatchRule) -> DataFrame:
    words = extract_alphanumeric_words(items["text"].combine_chunks()).hashed()
    keys, positions = _hash_ngrams(words, rule.seed_words)
    seeds = pd.DataFrame(
        {"key": keys, "item": words.owners()[positions]}
    ).drop_duplicates()
    index = WorkerSingleton(
        docs.sparkSession,
        _SeedIndex,
        items["item_id"].combine_chunks(),
        words,
        seeds,
        rule,
    )
    return flat_map_texts(
        docs,
        ["doc_id"],
        "text",
        lambda texts: index.get().matches(texts),
        _MATCH_SCHEMA,
    )


def _hash_ngrams(words: Ragged, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key and last-word position of every complete n-gram."""
    positions = np.flatnonzero(words.positions() >= n - 1)
    return ngram_keys(build_ngrams(words, n))[positions], positions


def _score_upper_bounds(item: np.ndarray, passages: Ragged) -> np.ndarray:
    """Compute an upper bound on each passage's alignment score by ignoring the item's word order.

    The bound is the maximum subarray sum of the word scores. Each passage's prefix sums are shifted below those of
    earlier passages to reset the running minimum. Passages must be non-empty.
    """
    word_scores = np.where(np.isin(passages.values, item), MATCH, max(MISMATCH, GAP))
    prefix_sums = np.cumsum(word_scores) - passages.owners() * np.abs(word_scores).sum()
    return np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
        passages.offsets[:-1],
    )


class _SeedIndex:
    """Index of each benchmark item's words and seed IDs. ``seeds`` must be sorted by item."""

    def __init__(
        self, item_ids: pa.Array, words: Ragged, seeds: pd.DataFrame, rule: MatchRule
    ) -> None:
        self._item_ids = item_ids
        self._words = words
        self._item_lengths = words.lengths
        self._rule = rule
        self._needed = MATCH * np.minimum(
            rule.min_similarity * words.lengths, rule.min_words
        )
        seed_ids, self._seeds = pd.factorize(seeds["key"])
        self._item_seeds = Ragged(
            seed_ids,
            lengths_to_offsets(np.bincount(seeds["item"], minlength=len(item_ids))),
        )

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        spans = extract_alphanumeric_words(texts)
        words, best = spans.hashed(), {}
        for text_idx, item, low, high in self._passages(words):
            item_words = self._words.sequence(item)
            passage = words.values[low:high]
            score, item_end, end = smith_waterman(item_words, passage)
            if (
                score >= self._needed[item]
                and score > best.get((text_idx, item), [0])[0]
            ):
                start = (
                    end
                    - smith_waterman(
                        item_words[:item_end][::-1], passage[:end][::-1]
                    ).passage_end
                )
                offsets = spans.starts[low + start], spans.ends[low + end - 1]
                best[text_idx, item] = score, *(
                    _byte_to_char_offset(spans.texts, text_idx, pos) for pos in offsets
                )

        rows = np.array(
            [(*pair, *match) for pair, match in best.items()], np.int64
        ).reshape(-1, 5)
        text_idx, item, score, start, end = rows.T.copy()
        return text_idx, (
            self._item_ids.take(item),
            score,
            score / (MATCH * self._item_lengths[item]),
            start,
            end,
        )

    def _passages(self, words: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and word range of each seed-hit window that could reach the threshold.

        Items are processed one at a time to bound memory when many items and texts share a seed.
        """
        keys, positions = _hash_ngrams(words, self._rule.seed_words)
        seed_ids = self._seeds.get_indexer(keys)
        positions = positions[seed_ids >= 0]
        seed_ids = seed_ids[seed_ids >= 0]
        n_hits = np.bincount(seed_ids, minlength=len(self._seeds))
        hits = Ragged(positions[seed_ids.argsort()], lengths_to_offsets(n_hits))

        for item in np.flatnonzero(
            self._item_seeds.sums(n_hits[self._item_seeds.values])
        ).tolist():
            item_seeds = self._item_seeds.sequence(item)
            hit_positions = np.sort(
                hits.values[concat_ranges(hits.offsets[item_seeds], n_hits[item_seeds])]
            )
            text_idx, low, high = _candidate_windows(
                words, hit_positions, self._item_lengths[item]
            )
            passages = Ragged(
                words.values[concat_ranges(low, high - low)],
                lengths_to_offsets(high - low),
            )
            viable = (
                _score_upper_bounds(self._words.sequence(item), passages)
                >= self._needed[item]
            )
            yield from zip(
                text_idx[viable].tolist(),
                repeat(item),
                low[viable].tolist(),
                high[viable].tolist(),
            )


def _candidate_windows(
    words: Ragged, hits: np.ndarray, item_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and word range of each cluster of sorted hit positions, padded to fit any match."""
    text_idx = np.searchsorted(words.offsets, hits, "right") - 1
    pad = (1 - MATCH // GAP) * item_length
    low = np.maximum(hits - pad, words.offsets[text_idx])
    high = np.minimum(hits + pad, words.offsets[text_idx + 1])
    is_window_start = np.append(True, low[1:] >= high[:-1])
    return (
        text_idx[is_window_start],
        low[is_window_start],
        high[np.roll(is_window_start, -1)],
    )


def _byte_to_char_offset(texts: Ragged, text_idx: int, byte_offset: int) -> int:
    """Convert a byte offset in the UTF-8 buffer to a code point offset within the given text."""
    return np.count_nonzero(
        texts.values[texts.offsets[text_idx] : byte_offset] & 0xC0 != 0x80
    )
