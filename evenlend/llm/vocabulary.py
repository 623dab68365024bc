"""Word counts for a training corpus, and the unigram baseline derived from them.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended to each text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, log10, when

from evenlend.llm.frames import store
from evenlend.llm.key_index import KeyIndex
from evenlend.llm.ragged import Ragged
from evenlend.llm.tasks import Columns, WorkerSingleton, flat_map_texts, iter_slices
from evenlend.llm.words import BOUNDARY, split_on_whitespace
from evenlend.runtime import collect_bounded, fetch_bounded, spread

MAX_FREQUENT_WORDS = 2**20
SLICES_PER_COUNT = 8


class Codebook:
    """A lookup table of the most frequent words, available to every task.

    Frequent words are encoded as their rank, which is cheap to shuffle, and all other words as their hash. The end
    token uses ``BOUNDARY`` as both its code and its hash.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        self.words, self.counts = KeyIndex(words), counts

    def codes(self, words: np.ndarray) -> np.ndarray:
        ranks = self.words.places(words)
        return np.where(ranks >= 0, ranks.view(np.uint64), words)

    def encode(self, texts: pa.Array) -> Ragged:
        words, offsets = tokenize_texts(texts)
        return Ragged(self.codes(words), offsets)


@dataclass(frozen=True)
class Vocabulary:
    """Corpus word statistics. ``counts`` holds each hashed ``word`` and its ``count``. Totals include end tokens."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    max_frequent: int
    codebook: WorkerSingleton[Codebook]

    def additive_scores(self, docs: DataFrame, pseudo_count: float = 0.1) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability with add-k smoothing) per ``doc_id``.

        Frequent words are scored map-side. Only rare words need the join with the counts table.
        """
        codebook = self.codebook

        def score_frequent_words(texts: pa.Array) -> tuple[np.ndarray, Columns]:
            """Emit one subtotal row per text, then one row per rare token. Subtotal rows can safely use any join key."""
            tokens = tokenize_texts(texts)
            local_codebook = codebook.get()
            ranks = local_codebook.words.places(tokens.values)
            rare_tokens = tokens.where(ranks < 0)
            counts = local_codebook.counts[ranks]
            token_stats = (
                np.ones_like(counts),
                counts > 0,
                np.log10(counts + pseudo_count),
            )
            subtotals = (
                np.pad(tokens.sums(stat * (ranks >= 0)), (0, len(rare_tokens.values)))
                for stat in token_stats
            )
            n_unscored = np.repeat([0, 1], [len(texts), len(rare_tokens.values)])
            words = np.append(np.arange(len(texts)), rare_tokens.values.view(np.int64))
            return np.append(np.arange(len(texts)), rare_tokens.owners()), (
                words,
                n_unscored,
                *subtotals,
            )

        output_schema = (
            "word long, n_open long, n_settled long, n_known long, logs double"
        )
        partial_scores_df = flat_map_texts(
            spread(docs), ["doc_id"], "text", score_frequent_words, output_schema
        )
        n_unscored = col("n_open")
        count = coalesce("count", lit(0))
        n_tokens = F.sum(col("n_settled") + n_unscored)
        log_count_sum = F.sum(col("logs") + n_unscored * log10(count + pseudo_count))
        return (
            partial_scores_df.join(self.counts, "word", "left")
            .groupBy("doc_id")
            .agg(
                n_tokens.alias("n_tokens"),
                F.sum(col("n_known") + least(n_unscored, count)).alias("n_known"),
                (
                    log_count_sum
                    - n_tokens
                    * math.log10(self.n_tokens + pseudo_count * (self.n_types + 1))
                ).alias("base_score"),
            )
        )


def tokenize_texts(texts: pa.Array) -> Ragged:
    return split_on_whitespace(texts).hashed().ended_with(BOUNDARY)


def count_vocabulary(
    docs: DataFrame, max_frequent: int = MAX_FREQUENT_WORDS
) -> Vocabulary:
    """Count all tokens in ``docs``. ``max_frequent`` limits the codebook size and does not affect results."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(iter_slices(batches), SLICES_PER_COUNT):
            words = pa.chunked_array(
                [tokenize_texts(texts).values.view(np.int64) for (texts,) in group]
            )
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    partial_counts = spread(docs.select("text")).mapInArrow(
        count_tokens, "word long, count long"
    )
    counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word_counts"
    )
    return build_vocabulary(counts, max_frequent)


def build_vocabulary(counts: DataFrame, max_frequent: int) -> Vocabulary:
    """Build a vocabulary from a stored word count table. Codes are assigned deterministically."""
    is_end_token = col("word") == BOUNDARY
    totals = counts.agg(
        F.sum("count"), F.count("*"), F.sum(when(is_end_token, col("count")))
    ).first()
    n_tokens, n_types, n_texts = (total or 0 for total in totals)

    # A corpus of N tokens has fewer than sqrt(2 N) distinct word frequencies.
    histogram = collect_bounded(
        counts.groupBy("count").agg(F.count("*")), math.isqrt(2 * n_tokens), "counts"
    )
    frequencies, n_words = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
    )
    count_cutoff = int(frequencies[np.cumsum(n_words) > max_frequent].max(initial=0))
    frequent = fetch_bounded(
        counts.where((col("count") > count_cutoff) & ~is_end_token),
        max_frequent,
        "frequent words",
    )
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words = np.append(BOUNDARY, frequent["word"].to_numpy()).view(np.uint64)
    codebook = WorkerSingleton(
        counts.sparkSession,
        Codebook,
        words,
        np.append(n_texts, frequent["count"].to_numpy()),
    )
    return Vocabulary(counts, n_tokens, n_types, max_frequent, codebook)
