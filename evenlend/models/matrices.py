"""The bridge between a column of feature vectors and numpy."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, least, lit, posexplode
from pyspark.sql.types import StructType

from evenlend.runtime import collect_bounded
from evenlend.sources.tables import to_ddl

# Long enough to make Python's overhead vanish, short enough for a feature's values to stay in the processor's cache.
CHUNK_ROWS = 30_000

# Bounds the groups times the slots of collected mean vectors.
MAX_MEANS = 200_000


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup Arrow batches into chunks of ``CHUNK_ROWS`` rows and a last, smaller one. None is empty."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        while sum(map(len, waiting)) >= CHUNK_ROWS:
            joined = pa.concat_batches(waiting)
            yield joined[:CHUNK_ROWS]
            waiting = [joined[CHUNK_ROWS:]]
    if any(map(len, waiting)):
        yield pa.concat_batches(waiting)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as a matrix with a row per feature and a column per record. Null becomes NaN."""
    cells = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        cells.reshape(len(vectors), len(cells) // len(vectors)).T
    )


def as_column(result: np.ndarray) -> pa.Array:
    """A value per record as a plain column, or a matrix as a column of vectors. NaN becomes null."""
    cells = pa.array(result.T.ravel(), from_pandas=True)
    if result.ndim == 1:
        return cells
    width, n_records = result.shape
    return pa.ListArray.from_arrays(
        np.arange(n_records + 1, dtype=np.int32) * width, cells
    )


def map_vectors(
    df: DataFrame,
    keep: Sequence[Column | str],
    vector: Column,
    compute: Callable[[np.ndarray], Sequence[np.ndarray]],
    outputs: Mapping[str, str],
) -> DataFrame:
    """The ``keep`` columns, and the ``outputs`` that ``compute`` makes of each matrix of vectors.

    A result with one value per record becomes a plain column, and a matrix becomes an array column.
    """
    source = df.select(*keep, vector.alias("_vector"))
    schema = StructType(
        [*source.schema.toNullable()[:-1], *StructType.fromDDL(to_ddl(outputs))]
    )
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            *kept, vectors = chunk.columns
            yield pa.record_batch(
                [*kept, *map(as_column, compute(as_matrix(vectors)))], names
            )

    return source.mapInArrow(run, schema)


def group_mean_vectors(
    df: DataFrame, vector: Column, group: Column
) -> dict[Any, list[float]]:
    """The mean of the complete vectors in each group. Tasks add up their own rows, so a group may be of any size."""
    cells = df.select(group.alias("group"), posexplode(vector).alias("slot", "value"))
    # Held within the extremes, the mean of a constant is free of rounding error.
    means = cells.groupBy("slot", "group").agg(
        least(greatest(avg("value"), F.min("value")), F.max("value"))
    )
    vectors = defaultdict(list)
    for _, name, mean in sorted(
        collect_bounded(means, MAX_MEANS, "feature means"), key=lambda row: row.slot
    ):
        vectors[name].append(mean)
    return dict(vectors)


def mean_vector(df: DataFrame, vector: Column, width: int) -> list[float]:
    """The mean of all vectors, or zeros if there are none."""
    return group_mean_vectors(df, vector, lit("all")).get("all", [0.0] * width)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """The probabilities that belong to log-odds of any size."""
    return 1 / (1 + np.exp(np.minimum(-margin, 700.0)))


def assign_bins(x: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """For the first ``len(edges)`` features, how many of the feature's edges each value has reached."""
    numbers = [np.searchsorted(own, values, "right") for own, values in zip(edges, x)]
    return np.array(numbers, np.int32).reshape(len(edges), x.shape[1])
