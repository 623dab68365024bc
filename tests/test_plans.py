"""Check the scalability properties of jobs by inspecting their physical plans."""

import re

import pytest

from evenlend.plans import audits, exploration, intake, monitoring, preparation, scoring


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job):
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        intake.derive_account_features,
        intake.sample_mortgages_by_year,
        preparation.stratified_split,
        preparation.stratified_folds,
        preparation.apply_preprocessor,
        preparation.reweigh_by_sex,
        scoring.score_linear_model,
        scoring.linear_attributions,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan_of, job):
    assert not re.search(r"\bExchange|Python|Arrow", plan_of(job))


def test_scan_pushes_down_year_filter_and_prunes_columns(plan_of):
    plan = plan_of(audits.lender_pricing_disparity)
    assert "PushedFilters: [In(archive_year" in plan
    assert "edit_note" not in plan


@pytest.mark.parametrize("job", [exploration.lender_affordability_profile])
def test_windows_over_values_are_partitioned_by_range_bucket(plan_of, job):
    plan = plan_of(job)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    # Each window is either partitioned by range bucket or runs over a group's bucket totals in bucket order.
    assert windows
    assert all(
        re.search(r"^_slice#|_slice#\d+ (ASC|DESC)", window) for window in windows
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_review_queue_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(monitoring.manual_review_queue)
    )
