"""Checkpoint the completed stages of a long-running job so that it can resume after an interruption."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from evenlend.llm.frames import write_table
from evenlend.sources import files
from evenlend.sources.sinks import Outputs

logger = logging.getLogger(__name__)

PROGRESS = "progress"


class ProgressTracker:
    """Tracks the table name and row count of each completed stage in the output directory's ``progress.json``.

    Raises ``ValueError`` if the directory was created from different ``inputs``, since its checkpoints would be stale.
    """

    def __init__(self, outputs: Outputs, inputs: Sequence[DataFrame]) -> None:
        fingerprints = [
            files.fingerprint_files(outputs.spark, df.inputFiles()) for df in inputs
        ]
        self._outputs = outputs
        self._record = {"inputs": fingerprints, "stages": {}}
        if outputs.has_document(PROGRESS):
            self._record = outputs.read_document(PROGRESS)
        if self._record["inputs"] != fingerprints:
            raise ValueError(
                f"{outputs.folder} was begun on other input files; start a new output folder"
            )

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed output, computing it only if the stage has not completed.

        Each attempt writes to a new directory, so partial output from an interrupted run is neither read nor deleted.
        """
        outputs = self._outputs
        completed = self._record["stages"]
        if stage not in completed:
            table_name = f"{stage}-{uuid.uuid4().hex[:8]}"
            completed[stage] = {
                "table": table_name,
                "n_rows": write_table(compute(), outputs.path(table_name)).count(),
            }
            outputs.write_document(self._record, PROGRESS)
        logger.info("Stage %s gave %d rows", stage, completed[stage]["n_rows"])
        return outputs.spark.read.parquet(outputs.path(completed[stage]["table"]))
