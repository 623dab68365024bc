"""Tests for the artifacts that reporting jobs write to their output directories."""

import pytest

from evenlend.plans import audits, preparation, streams
from evenlend.streaming.accounts import read_decisions
from tests.support import assert_same_table, append_table_file, read_stored_table


def test_saved_preprocessing_is_applied_to_other_accounts_without_refitting(
    spark, tiny_dir, tmp_path
):
    preprocessor_dir = str(tmp_path / "saved")
    preparation.fit_preprocessor(spark, tiny_dir, preprocessor_dir)
    append_table_file(
        read_stored_table(tiny_dir, "card_accounts")[:3], tmp_path, "card_accounts"
    )
    subset_df = preparation.apply_preprocessor(spark, str(tmp_path), preprocessor_dir)
    assert_same_table(
        subset_df,
        preparation.apply_preprocessor(spark, tiny_dir, preprocessor_dir).join(
            subset_df, "id", "semi"
        ),
    )


def test_saved_equalized_odds_rules_give_same_decisions_on_subset(
    spark, tiny_dir, tmp_path
):
    rules_dir = str(tmp_path / "saved")
    audits.fit_equalized_odds(spark, tiny_dir, rules_dir)
    append_table_file(
        read_stored_table(tiny_dir, "holdout_scores")[::-3], tmp_path, "holdout_scores"
    )
    subset_rows = audits.apply_equalized_odds(spark, str(tmp_path), rules_dir).collect()
    assert (
        set()
        < set(subset_rows)
        < set(audits.apply_equalized_odds(spark, tiny_dir).collect())
    )


def test_scoring_stream_preserves_raw_text_of_malformed_lines(spark, odd_dir, tmp_path):
    streams.stream_score_accounts(spark, odd_dir, str(tmp_path))
    lines = read_stored_table(odd_dir, "card_export_lines").to_pandas()
    decisions = read_decisions(spark, str(tmp_path)).toPandas().merge(lines)
    is_malformed = decisions["decision"] == "unreadable"
    assert is_malformed.any()
    assert (
        (decisions["unreadable_text"] == decisions["line_text"]) == is_malformed
    ).all()
    assert (
        len(list((tmp_path / "checkpoint/commits").glob("[0-9]*"))) == streams.BATCHES
    )
