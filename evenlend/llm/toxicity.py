"""A toxicity classifier built from two interpolated Kneser-Ney models, one for toxic and one for ordinary text.

The models share counts, discounts and backoff mass. Each weights an n-gram's discounted count by its class's share of
that n-gram. The share is inherited from the lower-order n-gram unless the training data shows a significant
difference. A rare phrase therefore gets its probability from the shared backoff counts, and does not skew the
likelihood ratio just because it happened to occur in one class.

Long words are split into a stem and a suffix token, so that unseen inflections of an insult share its counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    least,
    lit,
    octet_length,
    size,
    when,
    xxhash64,
)

from evenlend.llm.frames import store_briefly, write_table
from evenlend.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from evenlend.llm.tasks import Columns, WorkerSingleton, flat_map_texts, map_texts
from evenlend.llm.words import (
    BOUNDARY,
    context_keys,
    extend_ngram_keys,
    ngram_keys,
    build_ngrams,
    extract_alphanumeric_words,
)
from evenlend.models.matrices import sigmoid
from evenlend.runtime import fetch_bounded, materialize, spread
from evenlend.sources import files

CLASSES = ("ordinary", "toxic")
STEM_BYTES = 5

# Absolute discount for repeated n-grams. Singletons are fully discounted into the backoff mass, so they aren't stored.
DISCOUNT = 0.75

# Each occurrence of an n-gram is a vote for its document's class, capped at this many per n-gram and document.
MAX_VOTES = 2

# Scores are length-normalized: the posterior is computed from the per-token log-odds scaled to this many tokens.
REFERENCE_TOKENS = 200

# Every worker holds the full model in memory, so saved tables with more rows than this are rejected on load.
MAX_TABLE_ROWS = 2**23


class _NgramTable(NamedTuple):
    """The n-grams of one order. Arrays have an ordinary and a toxic row, and a trailing column for lookup misses."""

    grams: pd.Index
    discounted: np.ndarray
    toxic_share: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray

    @classmethod
    def of(
        cls, ngrams: pd.DataFrame, contexts: pd.DataFrame, neutral_share: float
    ) -> _NgramTable:
        """Build from per-n-gram class probabilities and ``toxic_share``, and per-context class backoff weights."""
        return cls(
            ngrams.index,
            np.array([np.append(ngrams[name], 0) for name in CLASSES]),
            np.append(ngrams["toxic_share"], neutral_share),
            contexts.index,
            np.array([np.append(contexts[name], 1) for name in CLASSES]),
        )

    def tables(self) -> dict[str, pd.DataFrame]:
        """Return the n-gram and context DataFrames in the format accepted by ``of``."""
        return {
            "grams": _to_class_frame(self.grams, self.discounted[:, :-1]).assign(
                toxic_share=self.toxic_share[:-1]
            ),
            "contexts": _to_class_frame(self.contexts, self.backoff[:, :-1]),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Out-of-vocabulary tokens share one unknown token. ``prior`` is the toxic document rate."""

    orders: Sequence[_NgramTable]
    vocabulary: np.ndarray
    prior: float

    def probabilities(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the conditional probability of each n-gram's last token under the ordinary and toxic models."""
        probs = np.full((2, len(ngrams[0])), 1 / (len(self.vocabulary) + 1))
        for n, table in enumerate(self.orders, 1):
            contexts = context_keys(ngrams[-n:])
            probs *= table.backoff.take(table.contexts.get_indexer(contexts), axis=1)
            probs += table.discounted.take(
                table.grams.get_indexer(extend_ngram_keys(contexts, ngrams[-1])), axis=1
            )
        return probs

    def judge(self, texts: pa.Array) -> Columns:
        tokens = tokenize_stems_and_suffixes(texts)
        log_probs = np.log(self.probabilities(build_ngrams(tokens, len(self.orders))))
        ordinary_ll, toxic_ll = (
            tokens.sums(class_log_probs) / tokens.lengths
            for class_log_probs in log_probs
        )
        log_odds = (
            toxic_ll
            - ordinary_ll
            + math.log(self.prior / (1 - self.prior)) / tokens.lengths
        )
        return sigmoid(REFERENCE_TOKENS * log_odds), toxic_ll, ordinary_ll

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keep`` columns, a ``score`` in [0, 1] and both models' per-token log-likelihoods.

        Scores depend only on the text. A text with no words has only the end token, so the prior determines its score.
        """
        model = WorkerSingleton(
            docs.sparkSession, ToxicityModel, self.orders, self.vocabulary, self.prior
        )
        output_schema = (
            "score double, toxic_log_likelihood double, ordinary_log_likelihood double"
        )
        return map_texts(
            spread(docs),
            keep,
            "text",
            lambda texts: model.get().judge(texts),
            output_schema,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a directory that must not exist yet. The metadata is written last as a commit marker."""
        for n, ngram_table in enumerate(self.orders, 1):
            for name, table in ngram_table.tables().items():
                _write_keyed_table(spark, table, f"{path}/{name}_{n}")
        _write_keyed_table(
            spark, pd.DataFrame(index=self.vocabulary), f"{path}/vocabulary"
        )
        metadata = {
            "order": len(self.orders),
            "prior": self.prior,
            "neutral_share": self.orders[0].toxic_share[-1],
        }
        files.write_document(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model, for example to score an unlabelled corpus."""
        metadata = files.read_document(spark, f"{path}/model.json")
        orders = []
        for n in range(1, metadata["order"] + 1):
            ngrams, contexts = (
                _read_keyed_table(spark, f"{path}/{name}_{n}")
                for name in ("grams", "contexts")
            )
            orders.append(_NgramTable.of(ngrams, contexts, metadata["neutral_share"]))
        return cls(
            orders,
            _read_keyed_table(spark, f"{path}/vocabulary").index.to_numpy(),
            metadata["prior"],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 3,
    max_docs: int = 5_000,
    max_bytes: int = 6 * 2**20,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Each class contributes a random sample of whole, deduplicated texts, capped at ``max_docs`` and ``max_bytes`` to
    bound the model size. Null labels are ignored, and conflicting labels resolve to 1. Without toxic examples, no
    score reaches 0.5.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    )
    n_toxic, n_labelled = doc_labels.agg(count_if("toxic"), F.count("*")).first()

    counts = _count_ngrams(
        _sample_training_docs(docs, doc_labels, max_docs, max_bytes), order
    )
    orders: list[_NgramTable] = []
    # Correct for multiple testing: more documents mean more n-grams are tested, so raise the threshold.
    g_threshold = 2 * math.log(2 + min(n_labelled, 2 * max_docs))
    for n in range(1, order + 1):
        orders.append(
            _estimate_ngram_table(
                counts.filter(pc.equal(pc.list_value_length(counts["words"]), n)),
                orders,
                g_threshold,
            )
        )
    vocabulary = pc.list_flatten(counts["words"]).unique().to_numpy().view(np.uint64)
    pa.default_memory_pool().release_unused()
    return ToxicityModel(orders, vocabulary, (n_toxic + 0.5) / (n_labelled + 2))


def tokenize_stems_and_suffixes(texts: pa.Array) -> Ragged:
    """Return each text's token hashes, splitting long words into stem and suffix and appending an end token."""
    words = extract_alphanumeric_words(texts)
    stem_ends = np.minimum(words.starts + STEM_BYTES, words.ends)
    n_tokens = 1 + (stem_ends < words.ends)
    token_offsets = lengths_to_offsets(n_tokens)
    starts = np.repeat(stem_ends, n_tokens)
    ends = np.repeat(words.ends, n_tokens)
    starts[token_offsets[:-1]], ends[token_offsets[:-1]] = words.starts, stem_ends
    hashes, offsets = words._replace(
        starts=starts, ends=ends, offsets=token_offsets[words.offsets]
    ).hashed()
    # Offset hashes by token type, so the same string gives distinct whole-word, stem and suffix tokens.
    token_types = np.repeat(n_tokens, n_tokens) + concat_ranges(0, n_tokens)
    return Ragged(hashes + token_types.view(np.uint64), offsets).ended_with(BOUNDARY)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Sample documents per class, selecting ids first so that only the sampled texts are shuffled.

    Texts are deduplicated by min-hash, since duplicates would otherwise count as independent evidence.
    """

    def compute_min_hash(texts: pa.Array) -> Columns:
        tokens = tokenize_stems_and_suffixes(texts)
        return [
            np.minimum.reduceat(
                ngram_keys(build_ngrams(tokens, 4)).view(np.int64), tokens.offsets[:-1]
            )
        ]

    sample_key = xxhash64("doc_id")
    ordinary_df, toxic_df = (
        labels.where(col("toxic") == flag).orderBy(sample_key).limit(max_docs)
        for flag in (False, True)
    )
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sampled_df = texts_df.where(octet_length("text") <= max_bytes).join(
        broadcast(ordinary_df.union(toxic_df)), "doc_id"
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("lot", "text")
    )
    return (
        map_texts(
            sampled_df,
            ["doc_id", "toxic", "text"],
            "text",
            compute_min_hash,
            "min_hash long",
        )
        .groupBy("toxic", "min_hash")
        .agg(F.min("text").alias("text"), F.min(sample_key).alias("lot"))
        .withColumn("bytes_so_far", cumulative_bytes)
        .where(col("bytes_so_far") <= max_bytes)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    """Collect the n-grams with a Kneser-Ney count above 1, with their class votes and their context's backoff mass.

    The highest order uses occurrence counts, and lower orders use continuation counts (distinct preceding tokens).
    The sample size bounds the result to at most ``order`` rows per two sampled tokens.
    """
    count = col("count")
    words = col("words")
    votes = least("count", lit(MAX_VOTES))

    def slice_ngram(start: int) -> Column:
        return F.slice(words, start, size(words) - 1)

    output_schema = "words array<long>, count long"
    doc_counts_df = flat_map_texts(
        sample,
        ["toxic"],
        "text",
        lambda texts: _distinct_ngrams(texts, order),
        output_schema,
    )
    totals_df = doc_counts_df.groupBy(words).agg(
        F.sum(count).alias("count"),
        F.sum(votes * col("toxic").cast("int")).alias("n_toxic"),
        F.sum(votes).alias("n_votes"),
    )
    with store_briefly(totals_df, "toxicity_counts") as ngrams_df:
        continuations_df = (
            ngrams_df.where(size(words) > 1)
            .groupBy(slice_ngram(2).alias("words"))
            .count()
        )
        highest_order_df = ngrams_df.where(size(words) == order).select(words, count)
        counts_df = highest_order_df.union(continuations_df).withColumn(
            "context", xxhash64(slice_ngram(1))
        )
        backoff_df = counts_df.groupBy("context").agg(
            F.sum(when(count > 1, DISCOUNT).otherwise(1.0)).alias("freed")
        )
        repeated_df = (
            counts_df.where(count > 1)
            .join(backoff_df, "context")
            .join(ngrams_df.where(count > 1).drop("count"), "words")
        )
        return repeated_df.drop("context").toArrow()


def _distinct_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, Columns]:
    tokens = tokenize_stems_and_suffixes(texts)
    text_indices = tokens.owners()
    columns = build_ngrams(tokens, order)
    rows, words, counts = [], [], []
    for n in range(1, order + 1):
        _, first_indices, ngram_counts = np.unique(
            ngram_keys([text_indices, *columns[-n:]]),
            return_index=True,
            return_counts=True,
        )
        ngrams = np.column_stack(
            [column[first_indices] for column in columns[-n:]]
        ).view(np.int64)
        rows.append(text_indices[first_indices])
        words.append(
            Ragged(ngrams.ravel(), np.arange(len(first_indices) + 1) * n).to_lists()
        )
        counts.append(ngram_counts)
    return np.concatenate(rows), (pa.concat_arrays(words), np.concatenate(counts))


def _estimate_ngram_table(
    table: pa.Table, lower_orders: Sequence[_NgramTable], g_threshold: float
) -> _NgramTable:
    n = len(lower_orders) + 1
    ngrams = list(pc.list_flatten(table["words"]).to_numpy().reshape(-1, n).T)
    count, backoff_mass, n_toxic, n_votes = (
        table[name].to_numpy() for name in ("count", "freed", "n_toxic", "n_votes")
    )

    neutral_share = (
        lower_orders[0].toxic_share[-1]
        if lower_orders
        else (n_toxic.sum() + 0.5) / (n_votes.sum() + 1)
    )
    prior_share = np.full(len(table), neutral_share)
    for length, lower_order in enumerate(lower_orders, 1):
        indices = lower_order.grams.get_indexer(ngram_keys(ngrams[-length:]))
        prior_share = np.where(
            indices >= 0, lower_order.toxic_share[indices], prior_share
        )
    smoothed_share = (n_toxic + prior_share) / (n_votes + 1)
    g_statistic = 2 * (
        n_toxic * np.log(smoothed_share / prior_share)
        + (n_votes - n_toxic) * np.log((1 - smoothed_share) / (1 - prior_share))
    )
    # Floor at the neutral share: if benign topics favored the ordinary class, a text would look toxic for omitting them.
    toxic_share = np.where(
        g_statistic >= g_threshold,
        np.maximum(smoothed_share, neutral_share),
        prior_share,
    )

    weighted_counts = (count - DISCOUNT) * np.array(
        [(1 - toxic_share) / (1 - neutral_share), toxic_share / neutral_share]
    )
    contexts, first_indices, context_indices = np.unique(
        context_keys(ngrams), return_index=True, return_inverse=True
    )
    totals = backoff_mass[first_indices] + np.array(
        [
            np.bincount(context_indices, weights, len(contexts))
            for weights in weighted_counts
        ]
    )
    ngram_probs = _to_class_frame(
        ngram_keys(ngrams), weighted_counts / totals[:, context_indices]
    ).assign(toxic_share=toxic_share)
    return _NgramTable.of(
        ngram_probs,
        _to_class_frame(contexts, backoff_mass[first_indices] / totals),
        neutral_share,
    )


def _to_class_frame(
    keys: np.ndarray | pd.Index, class_values: np.ndarray
) -> pd.DataFrame:
    return pd.DataFrame(class_values.T, keys, CLASSES)


def _write_keyed_table(spark: SparkSession, table: pd.DataFrame, path: str) -> None:
    """Write a table, storing its unsigned hash index as a signed ``key`` column because Spark has no unsigned types."""
    columns = {
        "key": table.index.to_numpy().view(np.int64),
        **{name: series.to_numpy() for name, series in table.items()},
    }
    write_table(spark.createDataFrame(pa.table(columns)), path)


def _read_keyed_table(spark: SparkSession, path: str) -> pd.DataFrame:
    table = fetch_bounded(
        spark.read.parquet(path), MAX_TABLE_ROWS, "rows in a model's table"
    ).to_pandas()
    return table.drop(columns="key").set_axis(table["key"].to_numpy().view(np.uint64))
