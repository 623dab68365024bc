"""Shared test helpers for comparing tables, running SQL and generating edge-case rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from evenlend.sources.tables import SCHEMAS, table_path

NAN = float("nan")

# Columns that are never null. The edge-case tables inject nulls into all other columns.
NON_NULLABLE_COLUMNS = {
    "card_accounts": {"id"},
    "card_statements": {"account_id", "received_at", "statement_id", "statement_month"},
    "mortgage_loans": {"archive_year", "record_id", "respondent_id"},
    "loan_applications": {"sk_id_curr"},
    "holdout_scores": {"case_id", "defaulted", "model_name", "score", "stage"},
    "scoring_log": {
        "branch_id",
        "model_name",
        "received_at",
        "request_id",
        "scored_at",
    },
    "repayment_outcomes": {"outcome_id", "reported_at", "request_id"},
}
DEDUP_KEYS = {
    "card_statements": "statement_id",
    "scoring_log": "request_id",
    "repayment_outcomes": "outcome_id",
}
SKEWED_COLUMNS = {
    "card_statements": "account_id",
    "mortgage_loans": "respondent_id",
    "holdout_scores": "score",
    "scoring_log": "branch_id",
    "repayment_outcomes": "request_id",
}

# Synthetic edge-case strings and malformed export fields.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " Male ",
    "FEMALE",
    '"quoted", text',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "é",
    "\U0001f600",
]
EDGE_CASE_FIELDS = [
    "",
    " 7 ",
    "-0",
    "007",
    "1 2",
    "+1",
    "1.",
    ".5",
    "1.5",
    "1e3",
    "NaN",
    '"1"',
    "١",
    "\t1",
    "1\r",
    "9" * 400,
]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return list(
        zip(
            *table.sort_by([(field.name, "ascending") for field in fields_floats_last])
            .to_pydict()
            .values()
        )
    )


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"\n{actual_row}\n{expected_row}"


def assert_shared_columns_equal(actual, expected):
    """Assert that two pandas DataFrames match on their shared columns, ignoring row order."""
    shared_columns = [name for name in expected if name in actual]
    sort_keys = [name for name in shared_columns if expected[name].dtype != float]
    actual, expected = (
        pdf[shared_columns].sort_values(sort_keys, ignore_index=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, atol=1e-9)


def compute_pairwise_auc(labels, scores) -> float:
    """Compute ROC-AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def read_report(spark, path) -> pd.DataFrame:
    """Read a CSV, JSON or Parquet report into a pandas DataFrame."""
    reader = spark.read.format(Path(path).suffix[1:]).options(
        header=True, inferSchema=True, escape='"'
    )
    return reader.load(str(path)).toPandas()


def read_stored_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def append_table_file(rows: pa.Table, data_dir: Path, name: str) -> None:
    """Append rows to a directory-backed table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = read_stored_table(source_dir, name)
        rows = table.to_pylist()
        if name in DEDUP_KEYS:
            rows = list({row[DEDUP_KEYS[name]]: row for row in rows}.values())
        if name in NON_NULLABLE_COLUMNS:
            _inject_edge_cases(rows, name, rng)
        if name in DEDUP_KEYS:
            rows += rows[::9] + rows[5:6] * 200
        if name == "holdout_scores":
            rows += _make_degenerate_scores()
        if name == "card_export_lines":
            rows += _make_malformed_export(
                [
                    row["line_text"]
                    for row in sorted(rows, key=lambda row: row["line_no"])
                ]
            )
        shuffled = [rows[index] for index in rng.permutation(len(rows))]
        pq.write_table(
            pa.Table.from_pylist(shuffled, table.schema),
            table_path(str(output_dir), name),
        )


def _inject_edge_cases(
    rows: list[dict], table_name: str, rng: np.random.Generator
) -> None:
    replacements = {
        "double": [None, NAN, 0.0, -0.0],
        "int": [None, 0, 2, -1],
        "string": [None, *EDGE_CASE_TEXTS],
    }
    for row in rows:
        for column, dtype in SCHEMAS[table_name].items():
            if column not in NON_NULLABLE_COLUMNS[table_name] and rng.random() < 0.06:
                row[column] = replacements[dtype][
                    rng.integers(len(replacements[dtype]))
                ]
    if table_name in SKEWED_COLUMNS:
        for row in rows[::3]:
            row[SKEWED_COLUMNS[table_name]] = rows[40][SKEWED_COLUMNS[table_name]]


def _make_degenerate_scores() -> list[dict]:
    """Build score rows for models with a single class, no approvals, null groups or a very narrow score range."""
    cases = {
        "one class": lambda n: (n / 50, 0, "Male", "<25"),
        "declines all": lambda n: (1.0, n % 2, ["Male", "Female"][n % 3 > 0], "55+"),
        "no groups": lambda n: (n / 40, n % 2, None, None),
        "narrow": lambda n: (
            0.29 + (n - 20) * 2.0**-54,
            int(n % 3 == 0),
            ["Male", "Female"][n % 2],
            "25-34",
        ),
    }
    return [
        dict(zip(SCHEMAS["holdout_scores"], (-n, model, stage, *make_values(n))))
        for model, make_values in cases.items()
        for stage in ("tuned", "joint")
        for n in range(41)
    ]


def _make_malformed_export(lines: list[str]) -> list[dict]:
    valid_fields = next(text for text in lines[2:] if text.count(",") == 24).split(",")
    texts = [
        ",".join([*valid_fields[:i], field, *valid_fields[i + 1 :]])
        for i in (0, 1, 5, 24)
        for field in EDGE_CASE_FIELDS
    ]
    texts += [
        "",
        "   ",
        "," * 24,
        "," * 25,
        ",".join([*valid_fields[:5], "2147483648", *valid_fields[6:]]),
    ]
    edge_case_rows = [("a b+%é:=.csv", 2 * i + 3, text) for i, text in enumerate(texts)]
    other_file_rows = [
        ("banner only.csv", 1, "banner"),
        ("z.csv", 2, lines[1].lower()),
        ("z.csv", 3, ",".join(valid_fields)),
    ]
    return [
        dict(zip(SCHEMAS["card_export_lines"], row))
        for row in edge_case_rows + other_file_rows
    ]
