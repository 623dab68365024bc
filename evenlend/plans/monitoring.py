"""Batch monitoring jobs for production models: re-audits, per-branch metrics, drift and the manual review queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from evenlend.features.accounts import PROTECTED_ATTRIBUTES
from evenlend.features.requests import (
    deduplicate_requests,
    has_valid_score,
    label_requests,
    with_protected_groups,
)
from evenlend.functions.periods import month_start, week_start
from evenlend.operators.drift import category_drift
from evenlend.operators.fairness import audit_groups, audit_summary
from evenlend.operators.metrics import RANKING_METRICS, evaluate, predict
from evenlend.operators.ordering import get_top_k_per_group
from evenlend.plans.inputs import load_labelled_accounts
from evenlend.runtime import collect_bounded, materialize, create_small_df
from evenlend.settings import DECISION_THRESHOLD
from evenlend.sources.keyed_table import KeyedTable
from evenlend.sources.sinks import Outputs
from evenlend.sources.tables import file_listing, read_table, rows_since

DRIFT_FIELDS = ("pay_0", *PROTECTED_ATTRIBUTES)
MAX_MONTHS = 12_000
PROCESSED_FILES = "seen_files"

HISTORY_KEYS = {"month_start": "date", "model_name": "string", "attribute": "string"}
HISTORY_VALUES = {
    "n": "bigint",
    **dict.fromkeys(("dp_difference", "dp_ratio", "eo_difference"), "double"),
    "flagged": "boolean",
    **dict.fromkeys(("roc_auc", "ks_statistic", "brier_score"), "double"),
    "checksum": "bigint",
}


def periodic_reaudit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-audit the production models' performance and fairness by month, and return the audit history.

    Reruns on the same ``output_dir`` are incremental and only process months affected by new files. The history stores
    a checksum of each month's labelled requests, and a month is re-audited and upserted only if its checksum changes.
    """
    outputs = Outputs.of(spark, "periodic_reaudit", output_dir)
    schema = HISTORY_KEYS | HISTORY_VALUES
    history = KeyedTable(
        spark, outputs.path("audit_history"), schema, list(HISTORY_KEYS), n_buckets=1
    )
    scoring_log, outcomes = inputs = [
        read_table(spark, data_dir, name)
        for name in ("scoring_log", "repayment_outcomes")
    ]
    if outputs.has_document(PROCESSED_FILES):
        processed_files = outputs.read_document(PROCESSED_FILES)["tables"]
        new_requests, new_outcomes = (
            df.select("request_id") for df in map(rows_since, inputs, processed_files)
        )
        scoring_log = _filter_to_affected_months(
            scoring_log, new_requests.union(new_outcomes)
        )
    dimensions = (
        month_start("scored_at").alias("month_start"),
        "model_name",
        *PROTECTED_ATTRIBUTES,
    )
    requests = materialize(
        label_requests(with_protected_groups(scoring_log), outcomes, *dimensions)
    )

    monthly_checksums = requests.groupBy("month_start").agg(
        bit_xor(xxhash64(*requests.columns)).alias("checksum")
    )
    changed_months = collect_bounded(
        monthly_checksums.join(history.read(), monthly_checksums.columns, "anti"),
        MAX_MONTHS,
        "months",
    )
    if changed_months:
        audits = _compute_monthly_audits(
            requests.where(
                col("month_start").isin([month for month, _ in changed_months])
            )
        )
        new_checksums = create_small_df(
            spark, changed_months, "month_start date, checksum bigint"
        )
        history.upsert(
            audits.join(new_checksums, "month_start"),
            f"audit {len(history.applied()) + 1}",
        )
    outputs.write_document({"tables": list(map(file_listing, inputs))}, PROCESSED_FILES)
    return history.read().drop("checksum")


def _filter_to_affected_months(
    scoring_log: DataFrame, requests: DataFrame
) -> DataFrame:
    """Filter the scoring log to the months in which any of the given requests were scored."""
    month = month_start("scored_at")
    affected_months = collect_bounded(
        scoring_log.join(requests, "request_id", "semi").select(month).distinct(),
        MAX_MONTHS,
        "months",
    )
    return scoring_log.where(month.isin([start for (start,) in affected_months]))


def _compute_monthly_audits(requests: DataFrame) -> DataFrame:
    group_keys = ["month_start", "model_name"]
    group_metrics = audit_groups(
        requests, "defaulted", predict(), PROTECTED_ATTRIBUTES, group_keys
    )
    parity = audit_summary(group_metrics, group_keys, also=[F.sum("n").alias("n")])
    return parity.join(
        evaluate(requests, "defaulted", "score", group_keys).drop("n"), group_keys
    )


def branch_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each production model per branch against the latest known outcomes."""
    group_keys = ["branch_id", "model_name"]
    scoring_log, outcomes = (
        read_table(spark, data_dir, name)
        for name in ("scoring_log", "repayment_outcomes")
    )
    requests = materialize(
        label_requests(scoring_log, outcomes, *group_keys).drop("request_id")
    )
    return evaluate(requests, "defaulted", "score", group_keys).select(
        *group_keys, *RANKING_METRICS, "brier_score", "f1"
    )


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in production status codes and demographics relative to the training accounts."""
    scoring_log = with_protected_groups(read_table(spark, data_dir, "scoring_log"))
    requests = deduplicate_requests(
        scoring_log, month_start("scored_at").alias("month_start"), *DRIFT_FIELDS
    )
    return category_drift(
        requests, load_labelled_accounts(spark, data_dir), DRIFT_FIELDS, "month_start"
    )


def manual_review_queue(
    spark: SparkSession, data_dir: str, queue_length: int = 20
) -> DataFrame:
    """Select the applications scored closest to the decision threshold, per branch and week, for underwriter review."""
    scoring_log = read_table(spark, data_dir, "scoring_log").where(has_valid_score())
    requests = deduplicate_requests(
        scoring_log,
        "branch_id",
        week_start("scored_at").alias("week_start"),
        "model_name",
        "score",
    )
    candidates = requests.withColumn(
        "distance", F.abs(col("score") - DECISION_THRESHOLD)
    )
    order_by = [col("distance"), col("request_id")]
    queue = get_top_k_per_group(
        candidates, ["branch_id", "week_start"], order_by, queue_length, "queue_no"
    )
    return queue.select(
        "branch_id",
        "week_start",
        "queue_no",
        "request_id",
        "model_name",
        "score",
        "distance",
    )
