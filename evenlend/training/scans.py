"""The step shared by all trainers: scan the rows, aggregate by key and compute model updates.

A scan reduces each partition to partial sums, such as gradients or histograms, for *all* active fits. Spark shuffles
the partial sums by key, and only the decisions computed from the totals are collected. A hyperparameter search
therefore needs only as many scans as its longest fit, regardless of the number of fits.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from evenlend.models.matrices import as_column, as_matrix, chunks
from evenlend.runtime import materialize
from evenlend.training.teams import (
    MAX_WORKER_GROUP_SIZE,
    BarrierWorker,
    run_with_retries,
    team_slots,
)

Key = tuple[int, ...]
KeyedArrays = Iterable[tuple[Key, np.ndarray]]
DecisionFn = Callable[[np.ndarray], np.ndarray]

# Above this number of tasks, aggregate in two stages so that no reducer has to read from every task.
MAX_FAN_IN = 256
ARRAYS_PER_BATCH = 32

ARRAY_SCHEMA = "key array<bigint>, shape array<bigint>, kind string, cells binary"
PACKED_SCHEMA = "part int, arrays binary"

# Sentinel ``part`` value that marks the result row among the packed chunks emitted by a worker group.
RESULT_ID = -1

# Packed chunks are concatenated up to this row count, which stays within the bit width of ``PackedGradients``.
MAX_PACKED_ROWS = 70_000


class Chunk(NamedTuple):
    """A batch of rows from the training subset ``part``. The last axis of every array indexes the rows.

    ``key`` is the per-row random seed, ``x`` holds the features or their bin indices, and ``margins`` holds the
    log-odds that a trainer persists between scans.
    """

    part: int
    key: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    x: np.ndarray
    margins: np.ndarray

    def margin_of(self, fit_idx: int) -> np.ndarray:
        """Return the margins for a fit, or zeros if none have been stored yet."""
        return self.margins[fit_idx] if len(self.margins) else np.zeros(len(self.label))


WorkerFn = Callable[[BarrierWorker, list[Chunk]], KeyedArrays]


@dataclass(frozen=True)
class TrainingRows:
    """A checkpointed DataFrame with ``n_tasks`` partitions that stores each row once, with its raw values and fold.

    Subset k in ``parts`` contains the rows outside fold k. On the executors, ``view`` transforms the raw values into
    a subset's features. If ``is_packed``, the DataFrame stores serialized chunks of each subset instead.
    """

    frame: DataFrame
    n_rows: int
    n_tasks: int
    parts: Sequence[int]
    view: Callable[[Chunk], Chunk]
    is_packed: bool = False

    def viewed(self, transform: Callable[[Chunk], Chunk]) -> TrainingRows:
        """Return a view that lazily applies ``transform`` on every scan. Nothing is materialized."""
        view = self.view
        return replace(self, view=lambda chunk: transform(view(chunk)))

    def of_parts(self, parts: Iterable[int]) -> TrainingRows:
        return replace(self, parts=sorted(set(parts)))

    def packed(self) -> TrainingRows:
        """Serialize each subset's transformed chunks, one binary value per chunk, to avoid per-row read overhead."""
        read_chunks = self._reader()
        return self._holding(
            self.frame.mapInArrow(
                lambda batches: _serialize_chunks(_concat_chunks(read_chunks(batches))),
                PACKED_SCHEMA,
            )
        )

    def stored(self) -> TrainingRows:
        return replace(self, frame=materialize(self.frame))

    def team_sizes(self, max_rows_per_task: float) -> range:
        """Return the worker group sizes that the session can run and that fit the rows in memory. May be empty."""
        min_size = max(math.ceil(self.n_rows / max_rows_per_task), min(self.n_tasks, 2))
        return range(
            min_size,
            min(
                team_slots(self.frame.sparkSession), self.n_tasks, MAX_WORKER_GROUP_SIZE
            )
            + 1,
        )

    def dealt_out(self, n_tasks: int) -> TrainingRows:
        """Pack the rows and repartition them across ``n_tasks`` workers."""
        rows = self.packed()
        worker_rank = spark_partition_id() % n_tasks
        repartitioned_df = rows.frame.withColumn("member", worker_rank).repartitionById(
            n_tasks, "member"
        )
        return replace(rows, frame=repartitioned_df, n_tasks=n_tasks)

    def run_team(self, jobs: Sequence[WorkerFn]) -> dict[Key, np.ndarray]:
        """Run each job in a barrier stage with one worker per partition, and collect the workers' shared results.

        A job may update its chunks' margins. They are checkpointed for the next job, so a task failure reruns only one.
        """
        rows, results = self, {}
        for job_number, job in enumerate(jobs, 1):
            rows, job_results = run_with_retries(
                self.frame.sparkSession,
                partial(rows._run_job, job, job_number < len(jobs)),
            )
            results |= job_results
        return results

    def with_margins(
        self, margin_fn: Callable[[Chunk], KeyedArrays], n_fits: int
    ) -> TrainingRows:
        """Checkpoint the rows with the updated margins that ``margin_fn`` returns, keyed by fit index."""
        parts, view = self.parts, self.view

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches):
                margins = np.zeros((n_fits, len(batch)))
                for part in parts:
                    for fit_idx, margin in margin_fn(view(_to_chunk(part, batch))):
                        margins[fit_idx] = margin
                yield batch.drop_columns("margins").append_column(
                    "margins", as_column(margins)
                )

        return replace(
            self,
            frame=materialize(
                self.frame.mapInArrow(update_margins, self.frame.schema.toNullable())
            ),
        )

    def scan(
        self,
        stats_fn: Callable[[Chunk], KeyedArrays],
        decision_fns: Mapping[Key, DecisionFn],
    ) -> dict[Key, np.ndarray]:
        """Sum the per-chunk arrays from ``stats_fn`` by key, and collect the result of each decision function.

        Keys and array sizes must depend only on the models, never on the row count. A key without a decision
        function is an error, so the driver collects at most one result per function.
        """
        read_chunks = self._reader()

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_arrays(
                sum_by_key(
                    pair for chunk in read_chunks(batches) for pair in stats_fn(chunk)
                )
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_arrays(sum_by_key(_read_arrays(batches)))

        def compute_decisions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_arrays(
                (key, decision_fns[key](total))
                for key, total in sum_by_key(_read_arrays(batches))
            )

        sums_df = self.frame.mapInArrow(aggregate_partition, ARRAY_SCHEMA)
        if self.n_tasks > MAX_FAN_IN:
            salted_df = sums_df.withColumn(
                "group", spark_partition_id() % math.ceil(self.n_tasks / MAX_FAN_IN)
            )
            sums_df = salted_df.repartition("key", "group").mapInArrow(
                merge_partial_sums, ARRAY_SCHEMA
            )
        n_reducers = min(
            len(decision_fns), self.frame.sparkSession.sparkContext.defaultParallelism
        )
        decisions_df = sums_df.repartition(n_reducers, "key").mapInArrow(
            compute_decisions, ARRAY_SCHEMA
        )
        return dict(_read_arrays(decisions_df.toArrow().to_batches()))

    def _run_job(
        self, job: WorkerFn, checkpoint_rows: bool, shared_dir: Path
    ) -> tuple[TrainingRows, dict[Key, np.ndarray]]:
        read_chunks = self._reader()
        n_workers = self.n_tasks

        def run_worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            worker = BarrierWorker(
                shared_dir, TaskContext.get().partitionId(), n_workers
            )
            local_chunks = list(_concat_chunks(read_chunks(batches)))
            result = dict(job(worker, local_chunks))
            if worker.number == 0:
                yield _serialize_arrays(RESULT_ID, result)
            if checkpoint_rows:
                yield from _serialize_chunks(local_chunks)

        rows = self._holding(
            self.frame.mapInArrow(run_worker, PACKED_SCHEMA, barrier=True)
        )
        rows = rows.stored() if checkpoint_rows else rows
        (result_row,) = rows.frame.where(col("part") == RESULT_ID).collect()
        return rows, pickle.loads(result_row.arrays)

    def _holding(self, packed_df: DataFrame) -> TrainingRows:
        return replace(self, frame=packed_df, view=lambda chunk: chunk, is_packed=True)

    def _reader(self) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Chunk]]:
        return partial(
            _deserialize_chunks if self.is_packed else _read_chunks,
            self.parts,
            self.view,
        )


def _to_chunk(part: int, rows: pa.RecordBatch) -> Chunk:
    scalars = (rows[name].to_numpy() for name in ("key", "label", "weight"))
    return Chunk(part, *scalars, as_matrix(rows["x"]), as_matrix(rows["margins"]))


def _read_chunks(
    parts: Sequence[int],
    view: Callable[[Chunk], Chunk],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Chunk]:
    for batch in chunks(batches):
        for part in parts:
            if len(subset_rows := batch.filter(batch["fold"].to_numpy() != part)):
                yield view(_to_chunk(part, subset_rows))


def _concat_chunks(input_chunks: Iterable[Chunk]) -> Iterator[Chunk]:
    buffers: dict[int, Chunk] = {}
    for chunk in input_chunks:
        if (buffered := buffers.get(chunk.part)) and len(buffered.label) + len(
            chunk.label
        ) <= MAX_PACKED_ROWS:
            chunk = Chunk(
                chunk.part,
                *(
                    np.concatenate(pair, axis=-1)
                    for pair in zip(buffered[1:], chunk[1:])
                ),
            )
        elif buffered:
            yield buffered
        buffers[chunk.part] = chunk
    yield from buffers.values()


def _serialize_arrays(part: int, arrays: tuple | dict) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": pa.array([part], pa.int32()), "arrays": [pickle.dumps(arrays)]}
    )


def _serialize_chunks(input_chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    return (_serialize_arrays(chunk.part, chunk[1:]) for chunk in input_chunks)


def _deserialize_chunks(
    parts: Sequence[int],
    view: Callable[[Chunk], Chunk],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Chunk]:
    for batch in batches:
        for part, arrays in zip(batch["part"].to_pylist(), batch["arrays"]):
            if part in parts:
                yield view(Chunk(part, *pickle.loads(arrays.as_buffer())))


def sum_by_key(arrays: KeyedArrays) -> KeyedArrays:
    totals: dict[Key, np.ndarray] = {}
    for key, values in arrays:
        if key in totals:
            totals[key] += values
        else:
            totals[key] = values.astype(np.float64)
    return totals.items()


def _write_arrays(arrays: KeyedArrays) -> Iterator[pa.RecordBatch]:
    """Serialize each array as one row, downcasting to float32 when that is lossless."""

    def to_row(key: Key, array: np.ndarray) -> dict:
        downcast = array.astype(np.float32)
        lossless = downcast if np.array_equal(downcast, array) else array
        return {
            "key": key,
            "shape": lossless.shape,
            "kind": lossless.dtype.char,
            "cells": lossless.tobytes(),
        }

    for batch in batched(arrays, ARRAYS_PER_BATCH):
        yield pa.RecordBatch.from_pylist([to_row(*pair) for pair in batch])


def _read_arrays(batches: Iterable[pa.RecordBatch]) -> KeyedArrays:
    for batch in batches:
        for row in batch.to_pylist():
            yield tuple(row["key"]), np.frombuffer(row["cells"], row["kind"]).reshape(
                row["shape"]
            )
