"""Barrier-mode training, for trainers that run too many iterations to launch a Spark job for each.

Spark partitions the rows across a group of concurrent worker tasks, each of which keeps its partition in memory. After
each step, the workers all-reduce their partial sums, whose size depends only on the model, through a shared directory.
``BarrierTaskContext.allGather`` could also exchange the sums, but takes one second per call.
"""

from __future__ import annotations

import logging
import os
import shutil
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from evenlend.runtime import get_checkpoint_dir

logger = logging.getLogger(__name__)

# Cap the group size because each step requires an all-to-all exchange between workers.
MAX_WORKER_GROUP_SIZE = 64

# Memory budget for each worker's partition. Data that exceeds it is rescanned at every step.
ROW_BYTES_PER_TASK = 2**30

MAX_WAIT_SECONDS = 1_800
MAX_ATTEMPTS = 4


@dataclass
class BarrierWorker:
    """One of ``size`` barrier tasks. All workers must make the same calls, with arrays of the same shape and dtype."""

    folder: Path
    number: int
    size: int
    step: int = 0

    def total(
        self, partial_sums: np.ndarray, item_slice: slice = slice(None)
    ) -> np.ndarray:
        """Sum ``partial_sums`` across all workers, restricted to ``item_slice`` along the first axis."""
        if self.size == 1:
            return partial_sums[item_slice]
        self.step += 1
        names = [f"{self.step}-{rank}" for rank in range(self.size)]
        with open(tmp_path := f"{self.folder}/draft-{self.number}", "wb") as file:
            file.write(np.ascontiguousarray(partial_sums))
        os.rename(tmp_path, f"{self.folder}/{names[self.number]}")
        self._wait_for(set(names))
        if self.step > 1:
            # Safe to delete: every worker that has written this step's sums has already read the previous step's.
            os.remove(f"{self.folder}/{self.step - 1}-{self.number}")
        total = partial_sums[item_slice].copy()
        offset = partial_sums[: item_slice.start or 0].nbytes
        for name in names[: self.number] + names[self.number + 1 :]:
            with open(f"{self.folder}/{name}", "rb") as file:
                file.seek(offset)
                total += np.frombuffer(file.read(total.nbytes), total.dtype).reshape(
                    total.shape
                )
        return total

    def decide(
        self, partial_sums: np.ndarray, decision_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``partial_sums`` across workers and apply ``decision_fn``, returning one column per item.

        Items are split across workers when there is at least one item per worker.
        """
        if len(partial_sums) < self.size:
            return decision_fn(self.total(partial_sums))
        local_slice = self.own(len(partial_sums))
        local_decisions = decision_fn(self.total(partial_sums, local_slice))
        decisions = np.zeros(
            (len(local_decisions), len(partial_sums)), local_decisions.dtype
        )
        decisions[:, local_slice] = local_decisions
        return self.total(decisions)

    def own(self, n_items: int) -> slice:
        """Return the slice of ``n_items`` items assigned to this worker."""
        return slice(
            n_items * self.number // self.size, n_items * (self.number + 1) // self.size
        )

    def _wait_for(self, names: set[str]) -> None:
        start = time.monotonic()
        while missing := names.difference(os.listdir(self.folder)):
            if (elapsed := time.monotonic() - start) > MAX_WAIT_SECONDS:
                raise TimeoutError(
                    f"{len(missing)} of {self.size} tasks wrote no sums to {self.folder}"
                )
            time.sleep(min(elapsed / 8, 0.05))


def team_slots(spark: SparkSession) -> int:
    """Return the maximum number of concurrent barrier workers.

    Return 0 if dynamic allocation is enabled, which rules out barrier stages, or if no shared directory is mounted.
    """
    if spark.conf.get(
        "spark.dynamicAllocation.enabled", "false"
    ).lower() == "true" or not _get_mounted_dir(spark):
        return 0
    context = spark.sparkContext._jsc.sc()
    return context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )


def run_with_retries[T](
    spark: SparkSession, job: Callable[[Path], T], attempts: int = MAX_ATTEMPTS
) -> T:
    """Run a barrier job with retries, giving each attempt a new directory for its partial sums.

    Spark does not retry a failed barrier result stage.
    """
    exchange_dir = _get_mounted_dir(spark) / f"team-{uuid.uuid4().hex}"
    exchange_dir.mkdir()
    try:
        return job(exchange_dir)
    except Py4JJavaError as error:
        if attempts == 1 or "failed barrier" not in str(error):
            raise
        logger.warning("A team lost a member and starts its job again")
    finally:
        shutil.rmtree(exchange_dir, ignore_errors=True)
    return run_with_retries(spark, job, attempts - 1)


def _get_mounted_dir(spark: SparkSession) -> Path | None:
    get_checkpoint_dir(spark)
    uri = urlsplit(spark.sparkContext.getCheckpointDir())
    return Path(uri.path) if uri.scheme == "file" and os.path.isdir(uri.path) else None
