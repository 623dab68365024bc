"""Track the input provenance of job runs so downstream jobs can find and reuse their outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenlend.runtime import collect_bounded, get_job_dir
from evenlend.sources import files
from evenlend.sources.accounts import LoadedAccounts
from evenlend.sources.sinks import Outputs

SUMMARY = "summary"
MAX_SUMMARY_ROWS = 100_000


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small DataFrame as a list of dicts for a JSON summary."""
    return [
        row.asDict()
        for row in collect_bounded(df, MAX_SUMMARY_ROWS, "rows in a summary")
    ]


def get_provenance(loaded: LoadedAccounts) -> dict[str, Any]:
    """Return the accounts' origin, synthetic flag and a fingerprint that changes with their input files."""
    fingerprint = files.fingerprint_files(
        loaded.accounts.sparkSession, loaded.accounts.inputFiles()
    )
    return {
        "origin": loaded.origin,
        "is_synthetic": loaded.is_synthetic,
        "stamp": fingerprint,
    }


def write_run_summary(
    outputs: Outputs, loaded: LoadedAccounts, summary: Mapping[str, Any]
) -> None:
    """Write the run summary. It is written last and serves as the run's completion marker."""
    outputs.write_document({"data": get_provenance(loaded), **summary}, SUMMARY)


def get_or_create_run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    loaded: LoadedAccounts,
    run_dir: str | None,
) -> Outputs:
    """Return the outputs of a completed run of ``job``, running the job only if none exists.

    Looks in ``run_dir`` if given; otherwise searches this application's runs for one with the same input provenance.
    """
    if run_dir is None:
        runs = Outputs(spark, get_job_dir(spark, job.__name__))
        provenance = get_provenance(loaded)
        for previous_run in map(
            runs.within, reversed(files.children(spark, runs.folder))
        ):
            if (
                previous_run.has_document(SUMMARY)
                and previous_run.read_document(SUMMARY)["data"] == provenance
            ):
                return previous_run
    outputs = Outputs.of(spark, job.__name__, run_dir)
    if not outputs.has_document(SUMMARY):
        job(spark, data_dir, outputs.folder)
    return outputs


def load_or_create_run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    loader: Callable[[SparkSession, str], LoadedAccounts],
    run_dir: str | None,
) -> Outputs:
    """Like ``get_or_create_run``, but reuse a completed ``run_dir`` even if its input accounts are unavailable."""
    if run_dir and (outputs := Outputs.of(spark, job.__name__, run_dir)).has_document(
        SUMMARY
    ):
        return outputs
    return get_or_create_run(spark, job, data_dir, loader(spark, data_dir), run_dir)
