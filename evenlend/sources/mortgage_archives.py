"""Validate yearly mortgage archives and combine their CSV files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from evenlend.features.mortgages import MORTGAGE_LABEL, label_loans, assign_loan_ids
from evenlend.operators.sampling import bernoulli_sample
from evenlend.runtime import collect_bounded, materialize
from evenlend.sources import files
from evenlend.sources.sinks import CSV_OPTIONS, Outputs
from evenlend.sources.tables import SCHEMAS, to_ddl

logger = logging.getLogger(__name__)

EXPECTED_YEARS = range(2007, 2018)
READ = "read"
MISSING = "missing"
CORRUPT = "corrupt"
_EXCLUDED_COLUMNS = {
    "archive_year",
    "respondent_id",
    "county_name",
    "edit_note",
    "hoepa_status",
}
FILE_COLUMNS = {
    name: dtype
    for name, dtype in SCHEMAS["mortgage_loans"].items()
    if name not in _EXCLUDED_COLUMNS
}


def get_archive_status(
    manifest: DataFrame, years: Sequence[int] = EXPECTED_YEARS
) -> dict[int, str]:
    """Classify each year's archive as readable, missing from the manifest, or corrupt (truncated or bad checksum)."""
    is_intact = col("has_end_record") & (col("crc_stored") == col("crc_read"))
    checks_df = manifest.where(col("archive_year").isin(*years)).select(
        "archive_year", is_intact
    )
    checks = dict(collect_bounded(checks_df, len(years), "archives, one per year"))
    return {
        year: MISSING if year not in checks else READ if checks[year] else CORRUPT
        for year in years
    }


def get_usable_years(status: Mapping[int, str]) -> list[int]:
    """Return the years whose archives are readable."""
    return [year for year, state in status.items() if state == READ]


def get_year_dir(archive_dir: str, year: int) -> str:
    """Return the directory containing a year's extracted CSV files."""
    return f"{archive_dir}/archive_year={year}"


def read_year(
    spark: SparkSession,
    archive_dir: str,
    year: int,
    line_sep: str | None = None,
    multi_line: bool = False,
) -> DataFrame | None:
    """Read a year's loans, selecting the required columns by header name and flagging malformed rows as ``is_damaged``.

    Returns None if a required column is missing. The read fails unless all of the year's files have the same header.
    Large files are split across tasks unless ``multi_line`` is set to allow line breaks in quoted fields.
    """
    year_dir = get_year_dir(archive_dir, year)
    # Use a null marker that never occurs in the data, so empty fields are null but quoted empty strings are preserved.
    options = CSV_OPTIONS | {
        "multiLine": multi_line,
        "nullValue": "\0",
        "lineSep": line_sep,
    }
    header = [name.lower() for name in spark.read.csv(year_dir, **options).columns]
    if not FILE_COLUMNS.keys() <= set(header):
        return None
    schema = to_ddl(
        {name: FILE_COLUMNS.get(name, "string") for name in [*header, "_damage"]}
    )
    # The parser must count all fields to detect truncated rows. It still converts only the required columns.
    reader = spark.read.schema(schema).options(
        columnPruning=False, columnNameOfCorruptRecord="_damage"
    )
    return reader.csv(year_dir, enforceSchema=False, **options).select(
        *FILE_COLUMNS,
        lit(year).alias("archive_year"),
        isnotnull("_damage").alias("is_damaged"),
    )


def prepare_archives(
    archive_dir: str,
    manifest: DataFrame,
    output_dir: str,
    fraction: float = 0.01,
    years: Sequence[int] = EXPECTED_YEARS,
    line_sep: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Union the valid archives into one labelled table with loan IDs, write it as CSV and return it.

    Each loan is sampled with probability ``fraction``, seeded by its year. A year is skipped with a warning if it is
    missing, fails the manifest checks, lacks a required column or has a malformed row. ``preparation_report.json``
    records the status of every year. Raises ValueError if no loans remain.
    """
    spark = manifest.sparkSession
    status = get_archive_status(manifest, years)
    year_dfs = []

    def skip_year(year: int, state: str, reason: str) -> None:
        status[year] = state
        logger.warning("Skipping the mortgages of %d: %s", year, reason)

    for year, state in status.items():
        if state != READ:
            skip_year(year, state, f"the archive is {state}")
        elif not files.children(spark, get_year_dir(archive_dir, year)):
            skip_year(year, MISSING, "its files are missing")
        elif (
            year_df := read_year(spark, archive_dir, year, line_sep, multi_line)
        ) is None:
            skip_year(year, CORRUPT, "its header lacks a needed column")
        else:
            year_dfs.append(year_df)
    if not year_dfs:
        raise ValueError(f"no usable mortgage archive in {archive_dir}")

    scan_metrics = Observation()
    year_counts = (
        count_if(col("archive_year") == year).alias(str(year)) for year in years
    )
    corrupt_years = collect_set(when(col("is_damaged"), col("archive_year"))).alias(
        "damaged"
    )
    raw_df = reduce(DataFrame.union, year_dfs).observe(
        scan_metrics, corrupt_years, *year_counts
    )
    loans = label_loans(raw_df, keep=["archive_year", "record_id"])
    sampled_df = materialize(
        bernoulli_sample(loans, "record_id", fraction, seed=col("archive_year"))
    )
    for year in sorted(scan_metrics.get["damaged"]):
        skip_year(
            year,
            CORRUPT,
            "it has a damaged row"
            + ("" if multi_line else ", or text that needs multi_line"),
        )

    valid_df = sampled_df.where(col("archive_year").isin(get_usable_years(status)))
    report = _build_preparation_report(valid_df, status, scan_metrics.get)
    if not report["rows_kept"]:
        raise ValueError(f"no mortgage archive in {archive_dir} gave any rows")
    outputs = Outputs(spark, output_dir)
    prepared_df = outputs.report(assign_loan_ids(valid_df), "prepared_loans", "csv")
    outputs.write_document(
        {"sampling_fraction": fraction} | report, "preparation_report"
    )
    logger.info(
        "Prepared %d loans with a high-cost rate of %.4f",
        report["rows_kept"],
        report["high_cost_rate"],
    )
    return prepared_df


def _build_preparation_report(
    valid_df: DataFrame, status: Mapping[int, str], scan_counts: Mapping[str, int]
) -> dict:
    totals = valid_df.rollup("archive_year").agg(
        struct(
            count("*").alias("rows_kept"), avg(MORTGAGE_LABEL).alias("high_cost_rate")
        )
    )
    stats = {
        year: total.asDict()
        for year, total in collect_bounded(totals, len(status) + 1, "years")
    }
    empty = {"rows_kept": 0, "high_cost_rate": None}
    year_reports = [
        {
            "archive_year": year,
            "status": state,
            "rows_scanned": scan_counts.get(str(year), 0),
            **stats.get(year, empty),
        }
        for year, state in status.items()
    ]
    return {**stats.get(None, empty), "years": year_reports}
