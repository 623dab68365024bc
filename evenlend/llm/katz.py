"""Katz backoff language model (1987) backed by distributed n-gram tables.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's count. An unseen n-gram
gets the context's backoff weight times the lower-order probability. The weights normalize each context's probabilities
to 1, and the remaining unigram mass goes to the unknown word. No n-grams are pruned, not even singletons.

Each order is a bucketed table in the shared directory. Scoring routes each token to the shard of its longest n-gram.
The shard either finds the n-gram, or applies the backoff weight and forwards the token to the next lower order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from evenlend.llm.frames import (
    hash_bucket,
    choose_num_partitions,
    read_bucketed,
    store,
    store_briefly,
    total_text_bytes,
    write_bucketed,
    write_table,
)
from evenlend.llm.katz_tables import (
    LOG_UNIT,
    NEW_SHARD_SCHEMA,
    SHARD_SCHEMA,
    OrderMetadata,
    LookupTable,
    good_turing_discounts,
    to_log_units,
    merge_ngram_counts,
    build_normalised_shard,
    factorize_runs,
    read_shard,
    compute_backoff_parameters,
)
from evenlend.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    assign_partitions,
    partition_records,
    deserialize_blocks,
)
from evenlend.llm.tasks import iter_slices
from evenlend.llm.vocabulary import (
    MAX_FREQUENT_WORDS,
    Vocabulary,
    count_vocabulary,
    build_vocabulary,
)
from evenlend.llm.words import (
    BOUNDARY,
    context_keys,
    extend_ngram_keys,
    ngram_keys,
    build_ngrams,
    mix64,
)
from evenlend.runtime import fetch_bounded, resolve_output_dir, spread
from evenlend.sources import files

SHARD_TOKENS = 2**20

# Maximum number of hot n-grams per order. Within this limit, an n-gram is hot if it exceeds 1/8 of a shard's tokens.
MAX_HOT_KEYS = 2**20

# Text is scored in chunks of at most this many bytes per token of total shard capacity.
CHUNK_BYTES_PER_TOKEN = 12

_NULL_ID = -(2**63)


class NgramTable(NamedTuple):
    """Metadata and shards for one n-gram order."""

    directory: OrderMetadata
    shards: DataFrame

    def visit(
        self,
        parcels: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup shuffle blocks with their target shards and apply ``func``. The shards are not shuffled."""
        return (
            parcels.groupBy("address")
            .cogroup(self.shards.groupBy("address"))
            .applyInArrow(func, schema)
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. ``tables`` are in ascending n-gram order, starting with unigrams."""

    vocabulary: Vocabulary
    tables: Sequence[NgramTable]
    portion_bytes: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return a ``score`` per ``doc_id``: the log10 probability of the text, including the end-of-text token.

        Empty text is scored as that token alone. Scores are summed over rows with the same id, including null ids.
        """
        docs = docs.select(
            coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("doc_id"), "text"
        )
        n_chunks = max(math.ceil(total_text_bytes(docs) / self.portion_bytes), 1)
        chunks = (
            spread(docs).where(hash_bucket(n_chunks, "doc_id") == chunk_id)
            for chunk_id in range(n_chunks)
        )
        scores = reduce(DataFrame.union, map(self._score_portion, chunks))
        return scores.withColumn("doc_id", nullif(col("doc_id"), lit(_NULL_ID)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save to ``model_dir``, which must not already exist. The manifest is written last as a commit marker."""
        write_table(self.vocabulary.counts, f"{model_dir}/word_counts")
        for metadata, shards in self.tables:
            write_bucketed(
                shards,
                f"{model_dir}/order_{metadata.order}",
                "address",
                metadata.n_shards,
            )
        manifest = {
            "max_frequent": self.vocabulary.max_frequent,
            "portion_bytes": self.portion_bytes,
            "directories": [table.directory.to_document() for table in self.tables],
        }
        files.write_document(spark, f"{model_dir}/model.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KatzModel:
        """Load a saved model. Shards are read in place as bucketed tables, so scoring doesn't shuffle them."""
        manifest = files.read_document(spark, f"{model_dir}/model.json")
        tables = [
            NgramTable(
                metadata,
                read_bucketed(
                    spark,
                    f"{model_dir}/order_{metadata.order}",
                    SHARD_SCHEMA,
                    "address",
                    metadata.n_shards,
                ),
            )
            for metadata in map(OrderMetadata.from_document, manifest["directories"])
        ]
        vocabulary = build_vocabulary(
            spark.read.parquet(f"{model_dir}/word_counts"), manifest["max_frequent"]
        )
        return cls(vocabulary, tables, manifest["portion_bytes"])

    def _score_portion(self, docs: DataFrame) -> DataFrame:
        codebook = self.vocabulary.codebook
        top_metadata = self.tables[-1].directory

        def partition_tokens(doc_ids: pa.Array, texts: pa.Array) -> pa.Table:
            tokens = codebook.get().encode(texts)
            token_doc_ids = np.repeat(doc_ids.to_numpy(), tokens.lengths)
            grams = build_ngrams(tokens, top_metadata.order)
            return partition_records(
                top_metadata.shards_of(grams, spread_by=token_doc_ids),
                [token_doc_ids, *grams],
            )

        pending_tokens = _map_slices(docs, partition_tokens, SHUFFLE_BLOCK_SCHEMA)
        costs = []
        lower_metadata = [None, *(table.directory for table in self.tables)]
        for table, lower in reversed(list(zip(self.tables, lower_metadata))):
            step_df = table.visit(
                pending_tokens,
                partial(_back_off, table.directory, lower),
                f"{SHUFFLE_BLOCK_SCHEMA}, is_open boolean",
            )
            step_df = store(step_df, "katz_steps")
            pending_tokens = step_df.where("is_open")
            costs.append(step_df.where(~col("is_open")))
        return (
            reduce(DataFrame.union, costs)
            .groupBy("address")
            .applyInArrow(_aggregate_scores, "doc_id long, score double")
        )


def fit_katz_model(
    docs: DataFrame,
    order: int = 3,
    max_discounted_count: int = 5,
    shard_tokens: int = SHARD_TOKENS,
    max_frequent: int = MAX_FREQUENT_WORDS,
) -> KatzModel:
    """Fit a model on the full ``text`` of every row, discounting counts up to ``max_discounted_count``.

    ``shard_tokens`` and ``max_frequent`` control the physical layout and do not affect scores. If the input is empty,
    every token maps to the unknown word, which has probability 1.
    """
    vocabulary = count_vocabulary(docs, max_frequent)
    texts = spread(docs.select("text"))
    n_shards = choose_num_partitions(
        docs.sparkSession, vocabulary.n_tokens, shard_tokens
    )
    hot_threshold = max(
        shard_tokens // 8, math.ceil(vocabulary.n_tokens / MAX_HOT_KEYS)
    )

    empty_lookup = LookupTable.of(np.zeros(0, np.uint64))
    tables = []
    lower = OrderMetadata(
        0, n_shards, np.ones(max_discounted_count + 2), empty_lookup, empty_lookup
    )
    for n in range(1, order + 1):
        start_of_text = context_keys([np.array([BOUNDARY], np.uint64)] * n)
        metadata = lower._replace(
            order=n,
            hot_contexts=LookupTable.of(
                np.union1d(lower.hot_grams.keys, start_of_text)
            ),
        )
        ngram_counts = (
            _count_ngrams(texts, vocabulary, metadata, tables[-1])
            if tables
            else _words(vocabulary, metadata)
        )
        with store_briefly(ngram_counts, "katz_counts") as count_blocks:
            metadata = _with_global_statistics(count_blocks, metadata, lower)
            shards = _write_shards(count_blocks, metadata, lower, hot_threshold)
        hot_columns = deserialize_blocks(
            fetch_bounded(
                shards.select("hot_grams").dropna(), MAX_HOT_KEYS, "hot n-grams"
            )[0],
            3,
        )
        lower = metadata._replace(hot_grams=LookupTable.of(*hot_columns))
        tables.append(NgramTable(lower, shards.drop("hot_grams")))
    return KatzModel(
        vocabulary, tables, n_shards * shard_tokens * CHUNK_BYTES_PER_TOKEN
    )


def _map_slices(df: DataFrame, func: Callable[..., pa.Table], schema: str) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in iter_slices(batches):
            yield from func(*columns).to_batches()

    return df.mapInArrow(map_batches, schema)


def _words(vocabulary: Vocabulary, directory: OrderMetadata) -> DataFrame:
    """Return unigram counts as shuffle blocks. At order 0, all probability mass belongs to the unknown word."""
    codebook = vocabulary.codebook

    def partition_unigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = codebook.get().codes(batch["word"].to_numpy().view(np.uint64))
            counts = batch["count"].to_numpy()
            columns = [codes, counts, np.zeros_like(counts), np.ones_like(counts)]
            yield from partition_records(
                directory.shards_of([codes]), columns
            ).to_batches()

    return vocabulary.counts.mapInArrow(partition_unigrams, SHUFFLE_BLOCK_SCHEMA)


def _count_ngrams(
    texts: DataFrame,
    vocabulary: Vocabulary,
    directory: OrderMetadata,
    lower_table: NgramTable,
) -> DataFrame:
    """Return n-gram counts as shuffle blocks.

    Counts are merged on the shard of each n-gram's suffix, which appends the suffix's count and denominator.
    """
    codebook = vocabulary.codebook
    lower = lower_table.directory

    def compute_partial_counts(texts: pa.Array) -> pa.Table:
        *grams, counts = merge_ngram_counts(
            build_ngrams(codebook.get().encode(texts), directory.order)
        )
        return partition_records(
            lower.shards_of(grams[1:], spread_by=grams[0]), [*grams, counts]
        )

    def merge_partial_counts(parcels: pa.Table, shard: pa.Table) -> pa.Table:
        *grams, counts = deserialize_blocks(parcels["parcel"], directory.order + 1)
        *grams, counts = merge_ngram_counts(grams, counts)
        suffix_stats = read_shard(lower.order, shard)[0].find(
            ngram_keys(grams[1:]), lower.hot_grams
        )
        return partition_records(
            directory.shards_of(grams), [*grams, counts, *suffix_stats]
        )

    return lower_table.visit(
        _map_slices(texts, compute_partial_counts, SHUFFLE_BLOCK_SCHEMA),
        merge_partial_counts,
        SHUFFLE_BLOCK_SCHEMA,
    )


def _with_global_statistics(
    parcels: DataFrame, directory: OrderMetadata, lower: OrderMetadata
) -> OrderMetadata:
    """Add the cross-shard statistics: the discounts, and the denominators and backoff weights of hot contexts."""
    hot_contexts = directory.hot_contexts.lookup
    n_classes = len(directory.discounts) + 1
    shape = (len(hot_contexts.keys) + 1, n_classes)

    def compute_partial_stats(blocks: pa.Array) -> pa.Table:
        """Aggregate by hot context and count class. Other contexts share row 0, and high counts share one class."""
        *grams, counts, lower_counts, lower_totals = deserialize_blocks(
            blocks, directory.order + 3
        )
        count_class = np.minimum(counts, n_classes - 1).view(np.int64)
        cells = (hot_contexts.places(context_keys(grams)) + 1) * n_classes + count_class
        metrics = (
            np.ones(len(cells)),
            counts,
            lower.probabilities(lower_counts, lower_totals),
        )
        nonempty_cells = np.flatnonzero(np.bincount(cells))
        return pa.table(
            [
                nonempty_cells,
                *(np.bincount(cells, values)[nonempty_cells] for values in metrics),
            ],
            ["cell", "n", "count", "mass"],
        )

    partial_stats = _map_slices(
        parcels.select("parcel"),
        compute_partial_stats,
        "cell long, n double, count double, mass double",
    )
    global_stats = fetch_bounded(
        partial_stats.groupBy("cell").sum("n", "count", "mass"),
        math.prod(shape),
        "count classes",
    )
    cells, *sums = (column.to_numpy() for column in global_stats.columns)
    counts_of_counts, counts, lower_mass = (
        np.bincount(cells, values, math.prod(shape)).reshape(shape) for values in sums
    )

    discounts = good_turing_discounts(counts_of_counts.sum(axis=0)[:-1])
    hot_params = compute_backoff_parameters(
        counts[1:].sum(axis=1),
        counts[1:, :-1] @ (1 - discounts),
        lower_mass[1:].sum(axis=1),
    )
    return directory._replace(
        discounts=discounts, hot_contexts=LookupTable.of(hot_contexts.keys, *hot_params)
    )


def _write_shards(
    parcels: DataFrame,
    directory: OrderMetadata,
    lower: OrderMetadata,
    hot_threshold: int,
) -> DataFrame:
    def build_shard(blocks: pa.Table) -> pa.Table:
        return build_normalised_shard(directory, lower, hot_threshold, blocks)

    shards = parcels.groupBy("address").applyInArrow(build_shard, NEW_SHARD_SCHEMA)
    output_dir = resolve_output_dir(
        parcels.sparkSession, f"katz_order_{directory.order}"
    )
    return write_bucketed(shards, output_dir, "address", directory.n_shards)


def _back_off(
    directory: OrderMetadata,
    lower: OrderMetadata | None,
    parcels: pa.Table,
    shard: pa.Table,
) -> pa.Table:
    """Run one backoff step, returning per-document costs and the unmatched tokens to look up at the lower order."""
    doc_ids, *grams = deserialize_blocks(parcels["parcel"], directory.order + 1)
    ngram_lookup, context_lookup = read_shard(directory.order, shard)
    contexts = context_keys(grams)
    counts, totals = ngram_lookup.find(
        extend_ngram_keys(contexts, grams[-1]), directory.hot_grams
    )
    seen = np.flatnonzero(counts > 0)
    unseen = np.flatnonzero(counts == 0)
    log_scores = np.empty(len(doc_ids), np.int64)
    log_scores[seen] = to_log_units(directory.probabilities(counts[seen], totals[seen]))
    _, log_scores[unseen] = context_lookup.find(
        contexts[unseen], directory.hot_contexts
    )

    unique_doc_ids, costs = _sum_by_document(doc_ids, -log_scores)
    cost_blocks = partition_records(
        assign_partitions(mix64(unique_doc_ids), directory.n_shards),
        [unique_doc_ids, costs],
    )
    doc_ids, *suffixes = (column[unseen] for column in (doc_ids, *grams[1:]))
    pending_blocks = (
        partition_records(
            lower.shards_of(suffixes, spread_by=doc_ids), [doc_ids, *suffixes]
        )
        if lower
        else cost_blocks[:0]
    )
    is_pending = np.repeat([False, True], [len(cost_blocks), len(pending_blocks)])
    return pa.concat_tables([cost_blocks, pending_blocks]).append_column(
        "is_open", pa.array(is_pending)
    )


def _aggregate_scores(parcels: pa.Table) -> pa.Table:
    doc_ids, costs = _sum_by_document(
        *(column.view(np.int64) for column in deserialize_blocks(parcels["parcel"], 2))
    )
    return pa.table({"doc_id": doc_ids, "score": -costs * LOG_UNIT})


def _sum_by_document(
    doc_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    group_idx, unique_doc_ids = factorize_runs(doc_ids)
    sums = np.zeros(len(unique_doc_ids), np.int64)
    np.add.at(sums, group_idx, values)
    return unique_doc_ids, sums
