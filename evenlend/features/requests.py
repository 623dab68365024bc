"""Clean, deduplicate and join live scoring requests and their outcome reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, struct, trim, when

from evenlend.features.accounts import SEX_LABELS
from evenlend.functions.categories import age_band


def has_valid_score() -> Column:
    """Check that the score is in [0, 1]. Failed requests (null, NaN or out-of-range scores) yield false or null."""
    return col("score").between(0.0, 1.0)


def is_decided() -> Column:
    """Check whether a report has a known outcome."""
    return col("defaulted").isin(0, 1)


def with_protected_groups(request_log: DataFrame) -> DataFrame:
    """Normalize ``sex``, which branches enter with inconsistent case and padding, and add ``age_group``."""
    normalized_sex = lower(trim("sex"))
    sex = coalesce(
        *(when(normalized_sex == label.lower(), label) for label in SEX_LABELS.values())
    )
    return request_log.withColumns({"sex": sex, "age_group": age_band(col("age"))})


def deduplicate_requests(request_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct rows of ``request_id`` and ``columns``.

    Redelivered requests are exact duplicates, so partial aggregation collapses them before the shuffle.
    """
    return request_log.select("request_id", *columns).distinct()


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each request's latest report with a known outcome as ``(request_id, report)``, breaking ties by ID."""
    report = struct("reported_at", "outcome_id", "defaulted")
    return (
        reports.where(is_decided())
        .groupBy("request_id")
        .agg(F.max(report).alias("report"))
    )


def label_requests(
    request_log: DataFrame, reports: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return each request that has a valid score and a label, with ``score``, ``defaulted`` and ``columns``."""
    labels = get_latest_reports(reports).select("request_id", "report.defaulted")
    return deduplicate_requests(
        request_log.where(has_valid_score()), "score", *columns
    ).join(labels, "request_id")
