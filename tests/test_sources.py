import json
import logging

import pytest

from evenlend.features.accounts import recode_accounts
from evenlend.plans.inputs import load_study_accounts
from evenlend.plans.intake import prepare_card_exports, prepare_mortgage_archives
from evenlend.plans.intake_sql import PREPARED_CARD_ACCOUNTS, PREPARED_MORTGAGE_LOANS
from evenlend.runtime import create_small_df
from evenlend.sources.accounts import load_accounts, write_prepared_accounts
from evenlend.sources.keyed_table import KeyedTable
from evenlend.sources.mortgage_archives import prepare_archives, read_year
from evenlend.sources.sinks import CSV_OPTIONS, Outputs
from evenlend.sources.tables import read_table
from tests.support import assert_same_table, read_report, run_sql, read_stored_table


@pytest.fixture(scope="module")
def export_lines(data_dir):
    return read_stored_table(data_dir, "card_export_lines")


@pytest.fixture(scope="module")
def export_dir(export_lines, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("exports")
    for file_name, lines in (
        export_lines.to_pandas().sort_values("line_no").groupby("file_name")
    ):
        (output_dir / file_name).write_bytes(
            "".join(f"{text}\r\n" for text in lines["line_text"]).encode()
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def archive_dir(spark, data_dir, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("archives")))
    outputs.write(
        read_table(spark, data_dir, "mortgage_loans"),
        "years",
        "csv",
        partition_by=["archive_year"],
    )
    return outputs.path("years.csv")


def test_exports_are_prepared_and_rerun_overwrites_output(
    spark, data_dir, export_dir, export_lines, tmp_path
):
    prepare_card_exports(spark, export_dir, str(tmp_path))
    accounts_df = prepare_card_exports(spark, export_dir, str(tmp_path))
    assert_same_table(accounts_df, run_sql(data_dir, PREPARED_CARD_ACCOUNTS))

    reloaded = load_study_accounts(spark, str(tmp_path))
    assert reloaded.origin == "prepared"
    assert_same_table(reloaded.accounts, accounts_df.drop("file_name", "line_no"))

    data_lines = export_lines.to_pandas().query("line_no > 2")
    quarantined = read_report(spark, tmp_path / "quarantine.json").merge(data_lines)
    assert len(quarantined) == len(data_lines) - accounts_df.count() > 0


def test_valid_archives_are_combined_and_skipped_years_reported(
    spark, data_dir, archive_dir, tmp_path, caplog
):
    loans_df = prepare_mortgage_archives(
        spark, data_dir, archive_dir, str(tmp_path), fraction=1.0, multi_line=True
    )
    expected = run_sql(data_dir, PREPARED_MORTGAGE_LOANS)
    assert_same_table(loans_df, expected)
    written_df = spark.read.csv(
        str(tmp_path / "prepared_loans.csv"), multiLine=True, **CSV_OPTIONS
    )
    assert (written_df.columns, written_df.count()) == (
        expected.column_names,
        len(expected),
    )

    report = json.loads((tmp_path / "preparation_report.json").read_text())
    assert report["high_cost_rate"] == pytest.approx(
        expected["high_cost_flag"].to_numpy().mean()
    )
    assert (
        sum(year["rows_scanned"] for year in report["years"])
        == report["rows_kept"]
        == len(expected)
    )
    skipped_statuses = [
        year["status"] for year in report["years"] if year["status"] != "read"
    ]
    assert sorted(skipped_statuses) == ["corrupt", "corrupt", "missing"]
    assert caplog.text.count("Skipping the mortgages") == len(skipped_statuses)


def test_archive_sample_has_consecutive_loan_ids(
    spark, data_dir, archive_dir, tmp_path
):
    loans = prepare_mortgage_archives(
        spark, data_dir, archive_dir, str(tmp_path), multi_line=True
    ).toPandas()
    years = json.loads((tmp_path / "preparation_report.json").read_text())["years"]
    assert len(loans) == pytest.approx(
        0.01 * sum(year["rows_scanned"] for year in years), rel=0.4
    )
    assert sorted(loans["loan_id"].str[-8:].astype(int)) == list(
        range(1, len(loans) + 1)
    )


def write_year_partition(base_dir, year, csv_text):
    (base_dir / f"archive_year={year}").mkdir()
    (base_dir / f"archive_year={year}/loans.csv").write_text(csv_text)


@pytest.fixture(scope="module")
def one_line_loans(tiny_dir):
    loans = read_stored_table(tiny_dir, "mortgage_loans").to_pandas(
        integer_object_nulls=True
    )
    return loans.drop(columns=["archive_year", "county_name", "edit_note"])


def test_read_year_resolves_columns_by_name_and_splits_large_files(
    spark, one_line_loans, tmp_path
):
    reordered = (
        one_line_loans.assign(remark="new").iloc[:, ::-1].rename(columns=str.upper)
    )
    write_year_partition(tmp_path, 2010, reordered.to_csv(index=False))
    write_year_partition(tmp_path, 2011, one_line_loans.to_csv(index=False))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    actual_df, expected_df = (
        read_year(session, str(tmp_path), year).drop("archive_year")
        for year in (2010, 2011)
    )
    assert_same_table(actual_df, expected_df)
    assert actual_df.where("applicant_sex_name = 'Male' AND NOT is_damaged").count() > 0
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 2


@pytest.mark.parametrize("multi_line", [False, True])
def test_corrupt_year_is_skipped_and_reported(
    spark, one_line_loans, tmp_path, multi_line
):
    # Simulate corruption: a truncated last row, a missing column and text in a numeric column.
    valid_csv = one_line_loans.to_csv(index=False)
    missing_column_csv = one_line_loans.drop(columns="applicant_sex_name").to_csv(
        index=False
    )
    csv_texts = [
        valid_csv,
        valid_csv[:-60],
        missing_column_csv,
        one_line_loans.assign(loan_amount_000s="many").to_csv(index=False),
    ]
    for year, csv_text in enumerate(csv_texts, 2010):
        write_year_partition(tmp_path, year, csv_text)
    manifest_rows = [(year, True, "0", "0") for year in range(2010, 2014)]
    schema = (
        "archive_year int, has_end_record boolean, crc_stored string, crc_read string"
    )
    manifest_df = create_small_df(spark, manifest_rows, schema)
    loans_df = prepare_archives(
        str(tmp_path),
        manifest_df,
        str(tmp_path),
        1.0,
        range(2010, 2014),
        multi_line=multi_line,
    )
    years = json.loads((tmp_path / "preparation_report.json").read_text())["years"]
    assert [year["status"] for year in years] == [
        "read",
        "corrupt",
        "corrupt",
        "corrupt",
    ]
    assert loans_df.count() == len(one_line_loans)


def test_prepare_archives_raises_when_no_year_yields_rows(
    spark, data_dir, archive_dir, tmp_path
):
    manifest_df = read_table(spark, data_dir, "mortgage_archives")
    with pytest.raises(ValueError, match="no usable mortgage archive"):
        prepare_archives(str(tmp_path), manifest_df, str(tmp_path))
    with pytest.raises(ValueError, match="gave any rows"):
        prepare_archives(archive_dir, manifest_df, str(tmp_path), fraction=0.0)


def test_load_accounts_falls_back_from_prepared_file_to_synthetic_data(
    spark, odd_dir, tmp_path, caplog
):
    accounts_dir = str(tmp_path)
    real_df = recode_accounts(read_table(spark, odd_dir, "card_accounts"))
    with caplog.at_level(logging.WARNING):
        generated = load_accounts(spark, accounts_dir, n_rows=50)
        cached = load_accounts(spark, accounts_dir, n_rows=50)
    assert "synthetic" in caplog.text
    resized = load_accounts(spark, accounts_dir, n_rows=60)
    write_prepared_accounts(real_df, accounts_dir)
    prepared = load_accounts(spark, accounts_dir)
    forced = load_accounts(spark, accounts_dir, force_synthetic=True, n_rows=50)

    results = [generated, cached, resized, prepared, forced]
    assert [result.origin for result in results] == [
        "generated",
        "cache",
        "generated",
        "prepared",
        "generated",
    ]
    assert [result for result in results if not result.is_synthetic] == [prepared]
    assert all(result.accounts.dtypes == real_df.dtypes for result in results)
    assert_same_table(cached.accounts, forced.accounts)
    assert_same_table(prepared.accounts, real_df)


def test_missing_data_dir_raises_instead_of_using_synthetic_data(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_study_accounts(spark, str(tmp_path / "absent"))


def test_keyed_table_applies_upserts_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"key": "int", "value": "string"}, ["key"], max_changes=2
    )
    expected = {}
    assert table.read().isEmpty()
    for batch_id, updates in enumerate(
        [{1: "a", 2: "b"}, {2: None, 3: "c"}, {}, {1: "d", 3: "e"}, {3: "f"}]
    ):
        assert table.upsert(
            create_small_df(spark, updates.items(), "key int, value string"),
            f"change {batch_id}",
        )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert not table.upsert(
        create_small_df(spark, [(1, "replayed")], "key int, value string"), "change 0"
    )
    assert table.read(
        matching=create_small_df(spark, zip([1, 1, 9]), "key int")
    ).collect() == [(1, "d")]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.upsert(spark.range(2), "first")
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(8).where("id < 7 OR raise_error('lost') IS NULL"), "second"
        )
    assert (table.applied(), table.read().count()) == (["first"], 2)
    assert table.upsert(spark.range(8), "second")
    assert table.read().count() == 8


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), {"id": "bigint"}, ["id"], max_changes=1, n_buckets=10
    )
    table.upsert(spark.range(1_000), "all")
    assert len(table.read(matching=spark.range(1)).inputFiles()) == 1
    table.upsert(spark.range(1), "one")
    assert 1 < spark.read.parquet(str(tmp_path / "version=2")).count() < 200
    assert (table.read().count(), len(table.read().inputFiles())) == (1_000, 10)
