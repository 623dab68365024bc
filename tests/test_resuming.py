"""Streaming and incremental jobs produce the same rows regardless of batching, restarts and replays."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenlend.plans import streams, streams_sql
from evenlend.plans.monitoring import periodic_reaudit
from evenlend.plans.monitoring_sql import PERIODIC_REAUDIT
from evenlend.plans.panel import AccountPanel
from evenlend.plans.panel_sql import MERGE_ACCOUNT_PANEL
from evenlend.sources.keyed_table import KeyedTable
from evenlend.sources.tables import SCHEMAS, read_table, table_path
from evenlend.streaming import outcomes
from evenlend.streaming.feeds import run_until_caught_up, read_table_stream
from tests.support import (
    assert_same_table,
    append_table_file,
    run_sql,
    read_stored_table,
)

# Maps each job to its reference SQL and its streaming source tables.
STREAMS = {
    streams.stream_fairness_monitor: (
        streams_sql.STREAM_FAIRNESS_MONITOR,
        ["scoring_log"],
    ),
    streams.stream_parity_alerts: (streams_sql.STREAM_PARITY_ALERTS, ["scoring_log"]),
    streams.stream_outcome_join: (
        streams_sql.STREAM_OUTCOME_JOIN,
        ["scoring_log", "repayment_outcomes"],
    ),
    streams.stream_calibration_monitor: (
        streams_sql.STREAM_CALIBRATION_MONITOR,
        ["repayment_outcomes"],
    ),
    streams.stream_score_accounts: (
        streams_sql.STREAM_SCORE_ACCOUNTS,
        ["card_export_lines"],
    ),
    streams.stream_account_features: (
        streams_sql.STREAM_ACCOUNT_FEATURES,
        ["card_statements"],
    ),
}


def copy_other_tables(
    source_dir: str, target_dir: Path, excluded_tables: list[str]
) -> None:
    for name in SCHEMAS.keys() - excluded_tables:
        shutil.copyfile(table_path(source_dir, name), table_path(str(target_dir), name))


@pytest.mark.parametrize("job", STREAMS)
def test_stream_processes_new_data_after_restart(spark, odd_dir, tmp_path, job):
    sql, source_tables = STREAMS[job]
    copy_other_tables(odd_dir, tmp_path, source_tables)
    for half in (0, 1):
        for name in source_tables:
            append_table_file(read_stored_table(odd_dir, name)[half::2], tmp_path, name)
        result_df = job(spark, str(tmp_path), str(tmp_path / "job"))
    assert_same_table(result_df, run_sql(odd_dir, sql))


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_fairness_monitor,
        streams.stream_calibration_monitor,
        streams.stream_account_features,
    ],
)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, rows, name):
        applied = original_upsert(table, rows, name)
        if name == "batch 1":
            raise RuntimeError("stopped for the test")
        return applied

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, odd_dir, str(tmp_path))
    assert_same_table(
        job(spark, odd_dir, str(tmp_path)), run_sql(odd_dir, STREAMS[job][0])
    )


def test_single_file_stream_accepts_new_rows_and_rejects_deletions(
    spark, tiny_dir, tmp_path
):
    scoring_log = read_stored_table(tiny_dir, "scoring_log")
    job = streams.stream_fairness_monitor

    def overwrite_and_run(table):
        pq.write_table(table, table_path(str(tmp_path), "scoring_log"))
        return job(spark, str(tmp_path), str(tmp_path / "job"), batches=1)

    overwrite_and_run(scoring_log[::2])
    assert_same_table(
        overwrite_and_run(scoring_log), run_sql(tiny_dir, STREAMS[job][0])
    )
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()
    with pytest.raises(ValueError, match="have left their table"):
        overwrite_and_run(scoring_log[10:])


def test_salting_new_hot_keys_between_runs_preserves_join_result(
    spark, odd_dir, tmp_path
):
    repayment_outcomes = read_stored_table(odd_dir, "repayment_outcomes")
    job_dir = str(tmp_path / "job")
    hot_request_ids = (
        repayment_outcomes["request_id"].to_pandas().value_counts().index[:60].tolist()
    )
    sql, source_tables = STREAMS[streams.stream_outcome_join]
    copy_other_tables(odd_dir, tmp_path, ["repayment_outcomes"])
    for half, request_ids in enumerate([hot_request_ids[40:], hot_request_ids]):
        append_table_file(repayment_outcomes[half::2], tmp_path, "repayment_outcomes")
        outcomes.salt_hot_requests(
            read_table(spark, odd_dir, "scoring_log"), request_ids, job_dir
        )
        input_streams = (
            read_table_stream(spark, str(tmp_path), name, job_dir, 1)
            for name in source_tables
        )
        run_until_caught_up(
            spark, outcomes.join_scores_with_outcomes(*input_streams, job_dir)
        )
    assert_same_table(
        outcomes.read_scored_outcomes(spark, job_dir), run_sql(odd_dir, sql)
    )


def test_panel_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    accounts_df = read_table(spark, odd_dir, "card_accounts")
    statements_df = read_table(spark, odd_dir, "card_statements")
    newer_df = statements_df.where("received_at >= '2024-04-10'")
    older_df = statements_df.where("received_at < '2024-04-10'")
    panel = AccountPanel(spark, str(tmp_path))
    panel.start_from(accounts_df)
    panel.merge({"newer": newer_df})

    restarted = AccountPanel(spark, str(tmp_path))
    restarted.start_from(accounts_df)
    restarted.merge(
        {"newer": newer_df, "older": older_df, "newer, sent again": newer_df}
    )
    assert restarted.table.applied() == [
        "initial accounts",
        "newer",
        "older",
        "newer, sent again",
    ]
    assert_same_table(restarted.read(), run_sql(odd_dir, MERGE_ACCOUNT_PANEL))


def test_reaudit_rewrites_only_changed_months(spark, tiny_dir, tmp_path):
    copy_other_tables(tiny_dir, tmp_path, ["repayment_outcomes"])
    scoring_log = read_stored_table(tiny_dir, "scoring_log").to_pandas()
    repayment_outcomes = read_stored_table(tiny_dir, "repayment_outcomes")
    late_march_ids = scoring_log["request_id"][
        (scoring_log["scored_at"].dt.month == 3) & (scoring_log["request_id"] % 2 == 0)
    ]
    is_late = repayment_outcomes["request_id"].to_pandas().isin(late_march_ids)

    def run_audit():
        return periodic_reaudit(spark, str(tmp_path), str(tmp_path / "job"))

    append_table_file(
        repayment_outcomes.filter(pa.array(~is_late)), tmp_path, "repayment_outcomes"
    )
    run_audit()
    append_table_file(
        repayment_outcomes.filter(pa.array(is_late)), tmp_path, "repayment_outcomes"
    )
    run_audit()
    assert_same_table(run_audit(), run_sql(tiny_dir, PERIODIC_REAUDIT))

    _, second_version_dir = sorted(
        (tmp_path / "job" / "audit_history").glob("version=*")
    )
    assert {
        row.month_start.month
        for row in spark.read.parquet(str(second_version_dir)).collect()
    } == {3}
