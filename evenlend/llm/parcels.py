"""Compact serialization for shuffling one record per token of a corpus.

As a Spark row, a record of a few integers is several times larger than the text it represents. Instead, each task
serializes its records into one compressed *block* (the ``parcel`` column) per target partition (``address``), and
Spark groups the blocks by partition. Records are passed in and returned as columns of 64-bit integers.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from evenlend.llm.ragged import run_offsets

SHUFFLE_BLOCK_SCHEMA = "address long, parcel binary"

# Values at or above this threshold are stored separately, so a few outliers don't widen the whole column.
_WIDE_VALUE_THRESHOLD = 2**24 - 1


def assign_partitions(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Range-partition hash keys evenly. Partition IDs preserve the order of the keys."""
    return ((keys >> 32) * n_partitions >> 32).view(np.int64)


def partition_records(
    partition_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Return one ``SHUFFLE_BLOCK_SCHEMA`` row per non-empty partition, preserving record order within each."""
    narrow_ids = partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0)))
    order = np.argsort(narrow_ids, kind="stable")
    starts = run_offsets(narrow_ids.take(order))[:-1]
    blocks = _serialize_blocks((column.take(order) for column in columns), starts)
    return pa.table(
        {
            "address": partition_ids[order[starts]],
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def deserialize_blocks(
    blocks: pa.Array | pa.ChunkedArray, n_columns: int
) -> list[np.ndarray]:
    """Deserialize the blocks and concatenate their records into ``uint64`` columns."""
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    streams = [
        io.BytesIO(decompressor.decompressobj().decompress(block.as_buffer()))
        for block in blocks
    ]
    for _ in range(n_columns):
        narrow = _decode_byte_planes(streams)
        wide = _decode_byte_planes(streams)
        columns.append(narrow.astype(np.uint64))
        if len(wide):
            columns[-1][np.flatnonzero(narrow == _WIDE_VALUE_THRESHOLD)] = wide
    return columns


def serialize_block(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize the records into a single block."""
    return _serialize_blocks(columns, np.zeros(1, np.int64))[0]


def _serialize_blocks(columns: Iterable[np.ndarray], starts: np.ndarray) -> list[bytes]:
    """Serialize the records into blocks, split at the offsets in ``starts``.

    Larger corpora produce more and smaller blocks, so array operations are vectorized across all blocks.
    """
    sections = []
    for column in columns:
        values = column.view(np.uint64)
        narrow = values.astype(np.uint32)
        wide = np.flatnonzero(values >= _WIDE_VALUE_THRESHOLD)
        narrow[wide] = _WIDE_VALUE_THRESHOLD
        sections += [
            _encode_byte_planes(narrow, starts),
            _encode_byte_planes(values[wide], np.searchsorted(wide, starts)),
        ]

    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for block_sections in zip(*sections):
        buffer = io.BytesIO()
        with compressor.stream_writer(buffer, closefd=False) as stream:
            for header, planes in block_sections:
                stream.write(header)
                for plane in planes:
                    stream.write(plane)
                    stream.flush(zstandard.FLUSH_BLOCK)
        blocks.append(buffer.getvalue())
    return blocks


def _encode_byte_planes(
    values: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[bytes, list[memoryview]]]:
    """Yield each block's header and byte planes, least significant first. Byte shuffling improves compression."""
    ends = np.append(starts, len(values))[1:]
    maxima = np.zeros(len(starts), values.dtype)
    maxima[starts < ends] = np.maximum.reduceat(values, starts[starts < ends])
    planes = [
        (values >> 8 * byte).astype(np.uint8).data
        for byte in range(_byte_width(int(maxima.max(initial=0))))
    ]
    for start, end, width in zip(
        starts.tolist(), ends.tolist(), map(_byte_width, maxima.tolist())
    ):
        yield ((end - start) << 4 | width).to_bytes(5), [
            plane[start:end] for plane in planes[:width]
        ]


def _byte_width(value: int) -> int:
    return (value.bit_length() + 7) // 8


def _decode_byte_planes(streams: Sequence[BinaryIO]) -> np.ndarray:
    """Decode the next section of every block into one array, using the smallest dtype that fits."""
    shapes = [divmod(int.from_bytes(stream.read(5)), 16) for stream in streams]
    max_width = max((width for _, width in shapes), default=0)
    values = np.zeros(sum(n for n, _ in shapes), np.min_scalar_type(256**max_width - 1))
    planes = [
        b"".join(
            [
                stream.read(n) if byte < width else bytes(n)
                for stream, (n, width) in zip(streams, shapes)
            ]
        )
        for byte in range(max_width)
    ]
    for plane in reversed(planes):
        values <<= 8
        values |= np.frombuffer(plane, np.uint8)
    return values
