"""Helpers for applying Arrow functions to a text column inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate amount of text a task processes at a time, to bound memory usage. A single longer text is not split.
SLICE_BYTES = 4 * 2**20

Columns = Sequence[np.ndarray | pa.Array | list]


def iter_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield batch slices as lists of columns, with about ``max_bytes`` of data in the last column.

    Nulls in the last column are replaced with empty values.
    """
    for batch in batches:
        *other_columns, texts = batch.columns
        texts = texts.fill_null("")
        sizes = pc.binary_length(texts).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield [column[start:end] for column in (*other_columns, texts)]


def flat_map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    text_col: str,
    func: Callable[[pa.Array], tuple[np.ndarray, Columns]],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each text to zero or more rows containing ``passthrough_cols`` and the columns declared in ``output_ddl``.

    ``func`` takes a slice of texts and returns the input index of each output row, along with the output columns.
    Output columns replace passthrough columns of the same name.
    """
    added_fields = StructType.fromDDL(output_ddl)
    source = df.select(*passthrough_cols, df[text_col].alias("_text")).drop(
        *added_fields.names
    )
    schema = StructType([*source.schema.toNullable()[:-1], *added_fields])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *passthrough, texts in iter_slices(batches, max_bytes):
            indices, columns = func(texts)
            yield pa.record_batch(
                [*(column.take(indices) for column in passthrough), *columns],
                schema=arrow_schema,
            )

    return source.toDF(*(f"column{i}" for i in range(len(source.columns)))).mapInArrow(
        process_batches, schema
    )


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    text_col: str,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``flat_map_texts``, but return exactly one row per text."""
    return flat_map_texts(
        df,
        passthrough_cols,
        text_col,
        lambda texts: (np.arange(len(texts)), func(texts)),
        output_ddl,
        max_bytes,
    )


class WorkerSingleton[T]:
    """An object lazily initialized once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *args: Any
    ) -> None:
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    def get(self) -> T:
        state = self._slot.value
        if "built" not in state:
            factory, args = cloudpickle.loads(state["recipe"])
            state.update(built=factory(*args), recipe=None)
        return state["built"]
