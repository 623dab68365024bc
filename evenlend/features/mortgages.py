"""Originated mortgages: high-cost label, protected attributes, column renaming and sequential loan IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from evenlend.functions.categories import relabel
from evenlend.functions.values import sum_terms, present
from evenlend.operators.ordering import compute_range_boundaries, with_running_totals
from evenlend.runtime import collect_bounded
from evenlend.sources.tables import TRACT_COLUMNS

MORTGAGE_LABEL = "high_cost_flag"
MORTGAGE_ATTRIBUTES = ("derived_race", "derived_sex")
MORTGAGE_MEASURES = ("loan_amount_000s", "applicant_income_000s", *TRACT_COLUMNS)
LOAN_ID_FORMAT = "HMDA-%08d"

# Columns whose values pass through unchanged, as output name -> source name in the archives.
PASSTHROUGH_COLUMNS = {
    "as_of_year": "as_of_year",
    "loan_type": "loan_type_name",
    "property_type": "property_type_name",
    "loan_purpose": "loan_purpose_name",
    "occupancy_type": "owner_occupancy_name",
    "preapproval": "preapproval_name",
    "state_code": "state_abbr",
    "income": "applicant_income_000s",
    "purchaser_type": "purchaser_type_name",
    "lien_status": "lien_status_name",
    "agency": "agency_abbr",
    **{name: name for name in TRACT_COLUMNS},
}

# Placeholder values used in filings when race or sex was not disclosed.
NOT_DISCLOSED = (
    "Information not provided by applicant in mail, Internet, or telephone application",
    "Not applicable",
)

MAX_ARCHIVE_YEARS = 200


def high_cost_flag() -> Column:
    """Return 1 for a high-cost loan and 0 otherwise. Lenders report a rate spread only for high-cost loans."""
    return present("rate_spread").isNotNull().cast("int")


def label_loans(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` followed by the prepared columns, including the label. Omit columns that leak the label."""
    return raw_df.select(
        *keep,
        *(col(source).alias(name) for name, source in PASSTHROUGH_COLUMNS.items()),
        high_cost_flag().alias(MORTGAGE_LABEL),
        relabel(
            col("applicant_race_name_1"), NOT_DISCLOSED, "Race Not Available"
        ).alias("derived_race"),
        relabel(col("applicant_sex_name"), NOT_DISCLOSED, "Sex Not Available").alias(
            "derived_sex"
        ),
        (col("loan_amount_000s").cast("long") * 1000).alias("loan_amount"),
    )


def assign_loan_ids(loans: DataFrame) -> DataFrame:
    """Replace ``archive_year`` and ``record_id`` with a consecutive ``loan_id`` ordered by those columns.

    Scans ``loans`` multiple times.
    """
    archive_year = col("archive_year")
    year_counts = collect_bounded(
        loans.groupBy(archive_year).count(), MAX_ARCHIVE_YEARS, "archive years"
    )
    year_offset = sum_terms(
        when(archive_year > year, lit(n).cast("long")).otherwise(0)
        for year, n in year_counts
    )
    numbered = with_running_totals(
        loans,
        "record_id",
        {"loans": lit(1)},
        ["archive_year"],
        compute_range_boundaries(loans, "record_id"),
    )
    return numbered.select(
        format_string(LOAN_ID_FORMAT, year_offset + col("running_loans")).alias(
            "loan_id"
        ),
        *(name for name in loans.columns if name not in ("archive_year", "record_id")),
    )
