"""Read and write a tokenized corpus encoded with Simple-8b.

The output directory contains numbered shards, with documents sorted by ascending ``doc_id`` across all shards. Each
shard is an uncompressed Parquet file, so Spark can commit it safely to any storage backend. The columns are:

- ``doc_id`` and ``n_tokens``;
- ``shard`` and ``shard_start``: the shard number and the document's token offset within that shard;
- ``words``: the ids in blocks of ``BLOCK_IDS``, encoded as little-endian 64-bit words (see ``simple8b``);
- ``block_offsets``: the word offset of each block, so part of a long document can be decoded independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenlend.llm import simple8b
from evenlend.llm.frames import with_prefix_sum
from evenlend.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from evenlend.llm.tasks import iter_slices
from evenlend.llm.tokenizing import TextEncoder

BLOCK_IDS = 512
WORD_DTYPE = "<u8"
FILE_SCHEMA = "doc_id long, shard long, shard_start long, n_tokens long, block_offsets array<long>, words binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, eos_id: int = 0
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the result to ``path``, which must not already exist.

    An empty or null text is encoded as just ``eos_id``. Duplicate rows are kept, and a null ``doc_id`` sorts first.
    """
    encoder = TextEncoder.on_workers(docs.sparkSession, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        n_written = 0
        for doc_ids, texts in iter_slices(batches):
            ids = encoder.get().encode(texts).ended_with(eos_id)
            words, block_offsets = encode_documents(ids)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": np.full(len(texts), shard),
                    "shard_start": n_written + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "block_offsets": block_offsets.to_lists(),
                    "words": words.to_bytes(),
                }
            )
            n_written += len(ids.values)

    partitioned_docs = docs.select(
        col("doc_id").cast("long"), "text"
    ).repartitionByRange("doc_id")
    shards = partitioned_docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_shard, FILE_SCHEMA
    )
    shards.write.parquet(path, compression="none")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, n_tokens, offsets, words in iter_slices(batches):
            ids = decode_documents(
                Ragged.of_bytes(words, WORD_DTYPE),
                Ragged.of_lists(offsets),
                n_tokens.to_numpy(),
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": n_tokens,
                    "ids": ids.to_bytes(),
                }
            )

    rows = with_prefix_sum(
        spark.read.schema(FILE_SCHEMA).parquet(path), "shard", col("n_tokens")
    )
    encoded = rows.select(
        "doc_id",
        col("earlier") + col("shard_start"),
        "n_tokens",
        "block_offsets",
        "words",
    )
    return encoded.mapInArrow(
        decode_rows, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_documents(ids: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each document and return its Simple-8b words and the offsets of its blocks within them."""
    sizes = _block_sizes(ids.lengths)
    words, block_starts = simple8b.encode(
        Ragged(ids.values, lengths_to_offsets(sizes.values))
    )
    doc_starts = block_starts[sizes.offsets]
    return Ragged(words, doc_starts), Ragged(
        block_starts[:-1] - doc_starts[sizes.owners()], sizes.offsets
    )


def decode_documents(
    words: Ragged, block_offsets: Ragged, n_tokens: np.ndarray
) -> Ragged:
    """Decode the output of ``encode_documents`` back into each document's token ids."""
    block_starts = np.append(
        block_offsets.values + words.offsets[block_offsets.owners()], len(words.values)
    )
    ids = simple8b.decode(
        Ragged(words.values, block_starts), _block_sizes(n_tokens).values
    )
    return Ragged(ids, lengths_to_offsets(n_tokens))


def _block_sizes(n_tokens: np.ndarray) -> Ragged:
    n_blocks = -(-n_tokens // BLOCK_IDS)
    n_remaining = np.repeat(n_tokens, n_blocks) - BLOCK_IDS * concat_ranges(0, n_blocks)
    return Ragged(np.minimum(n_remaining, BLOCK_IDS), lengths_to_offsets(n_blocks))
