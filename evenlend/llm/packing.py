"""Pack tokenized documents into training sequences with minimal padding.

Each document is split into full-length chunks and a shorter remainder, the *tail*. Tails are bin-packed into shared
sequences using patterns that ``cutting_stock`` computes from the histogram of tail lengths. Each slot in a pattern is
assigned a rank range among the tails of that length, so only the histogram is collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from evenlend.llm.cutting_stock import solve_lp_relaxation, round_plan
from evenlend.llm.frames import hash_bucket, store, with_prefix_sum
from evenlend.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from evenlend.llm.tasks import iter_slices
from evenlend.llm.tokenizing import ID_DTYPE, TextEncoder
from evenlend.runtime import collect_bounded, create_small_df, spread

ID_BYTES = np.dtype(ID_DTYPE).itemsize

# Tails of equal length are ranked in salt buckets ("lanes") of about this size, to avoid skew on common lengths.
TAILS_PER_LANE = 50_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (in its document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` (contiguous from 0) and ``offset`` (in its sequence). Tails left over after rounding, or whose
    pattern exceeds the ``max_padding`` ratio, are concatenated into the last sequences and split at their boundaries.

    Every input row is a document terminated by ``eos_id``, even with empty text or a null or duplicate ``doc_id``.
    """
    spark = docs.sparkSession
    chunks = store(
        _split_documents(docs, tokenizer_path, capacity, eos_id), "packing_pieces"
    )
    histogram = dict(
        collect_bounded(chunks.groupBy("length").count(), capacity, "lengths")
    )
    placement_schema = (
        "length long, first_rank long, end_rank long, first_position long, stride long"
    )
    placements = create_small_df(
        spark, plan_placements(histogram, capacity, max_padding), placement_schema
    )

    rank = col("rank")
    first_rank = col("first_rank")
    positioned_chunks = (
        _rank_pieces(chunks, histogram, capacity)
        .join(broadcast(placements), "length")
        .where((first_rank <= rank) & (rank < col("end_rank")))
        .withColumn(
            "position", col("first_position") + (rank - first_rank) * col("stride")
        )
    )
    return _split_at_boundaries(positioned_chunks, capacity)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``ids``, and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_placements(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Plan chunk positions as global token offsets into the concatenation of all sequences.

    Yields ``(length, first_rank, end_rank, first_position, stride)`` for each half-open range of chunk ranks.
    There are at most ``capacity`` patterns, each with at most ``capacity`` slots.
    """
    tail_counts = {
        length: count for length, count in histogram.items() if length < capacity
    }
    plan = solve_lp_relaxation(tail_counts, capacity)
    dense_plan = {
        pattern: uses
        for pattern, uses in plan.items()
        if sum(pattern) >= (1 - max_padding) * capacity
    }

    n_placed, position = Counter(), 0
    for pattern, uses in [
        ((capacity,), histogram.get(capacity, 0)),
        *round_plan(dense_plan, tail_counts).items(),
    ]:
        for length, offset in zip(pattern, lengths_to_offsets(pattern).tolist()):
            yield length, n_placed[length], n_placed[
                length
            ] + uses, position + offset, capacity
            n_placed[length] += uses
        position += uses * capacity
    for length, count in sorted((Counter(tail_counts) - n_placed).items()):
        yield length, n_placed[length], tail_counts[length], position, length
        position += count * length


def _split_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into full chunks and tails. Full chunks are ranked per partition to avoid a shuffle."""
    encoder = TextEncoder.on_workers(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        n_full = 0
        for doc_ids, texts in iter_slices(batches):
            ids = encoder.get().encode(texts).ended_with(eos_id)
            n_chunks = -(-ids.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(texts)), n_chunks)
            start = concat_ranges(0, n_chunks) * capacity
            length = np.minimum(ids.lengths[doc_idx] - start, capacity)
            full_ranks = n_full + lengths_to_offsets(length == capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "start": start,
                    "length": length,
                    "ids": Ragged(ids.values, lengths_to_offsets(length)).to_bytes(),
                    "doc_tokens": ids.lengths[doc_idx],
                    "lane": np.full(len(doc_idx), partition_id),
                    "rank": full_ranks[:-1],
                }
            )
            n_full = full_ranks[-1]

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, lane long, rank long"
    return spread(docs.select(col("doc_id").cast("long"), "text")).mapInArrow(
        chunk_partition, schema
    )


def _rank_pieces(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each chunk a zero-based rank among the chunks of the same length."""
    n_salts = lit(
        np.array(
            [
                math.ceil(histogram.get(length, 1) / TAILS_PER_LANE)
                for length in range(capacity + 1)
            ]
        )
    )
    salt = hash_bucket(n_salts[col("length").cast("int")], "doc_id")
    full_chunks = chunks.where(col("length") == capacity)
    tails = chunks.where(col("length") < capacity).withColumn("lane", salt)
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "start", "ids")
        )
        - 1
    )
    all_chunks = full_chunks.union(tails.withColumn("rank", local_rank))
    ranked = with_prefix_sum(
        all_chunks, "lane", lit(1), by=["length"], counted=full_chunks.union(tails)
    )
    return ranked.withColumn("rank", col("earlier") + col("rank"))


def _split_at_boundaries(positioned_chunks: DataFrame, capacity: int) -> DataFrame:
    """Convert global positions to sequence IDs and offsets, splitting chunks that cross a sequence boundary."""

    def make_slice(slice_start: Column, length: Column) -> Column:
        return struct(slice_start.cast("long").alias("skipped"), length.alias("length"))

    split_at = least("length", capacity - col("position") % capacity)
    slices = inline(
        array(
            make_slice(lit(0), split_at), make_slice(split_at, col("length") - split_at)
        )
    )
    slice_start = col("skipped")
    length = col("length")
    position = col("position") + slice_start
    return (
        positioned_chunks.select(
            "doc_id", "start", "ids", "doc_tokens", "position", slices
        )
        .where(length > 0)
        .select(
            "doc_id",
            (col("start") + slice_start).alias("start"),
            "length",
            col("ids")
            .substr(
                (slice_start * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            )
            .alias("ids"),
            "doc_tokens",
            call_function("div", position, lit(capacity)).alias("sequence_id"),
            (position % capacity).alias("offset"),
        )
    )
