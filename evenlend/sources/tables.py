"""Input table schemas and readers. Table ``name`` is stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from evenlend.sources import files

# Six months of account history, newest first. There is no pay_1.
STATUS_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in range(1, 7))
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in range(1, 7))
ACCOUNT_LABEL = "default_payment_next_month"

RATING_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
BUILDING_COLUMNS = tuple(
    f"{measure}_{statistic}"
    for measure in ("commonarea", "livingarea", "landarea", "floorsmax", "years_build")
    for statistic in ("avg", "mode", "medi")
)

TRACT_COLUMNS = {
    "population": "int",
    "minority_population": "double",
    "hud_median_family_income": "int",
    "tract_to_msamd_income": "double",
    "number_of_owner_occupied_units": "int",
    "number_of_1_to_4_family_units": "int",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "card_accounts": {
        "id": "bigint",
        "limit_bal": "double",
        **dict.fromkeys(
            ("sex", "education", "marriage", "age", *STATUS_COLUMNS), "int"
        ),
        **dict.fromkeys(BILL_COLUMNS + PAYMENT_COLUMNS, "double"),
        ACCOUNT_LABEL: "int",
    },
    "card_export_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "card_statements": {
        "statement_id": "bigint",
        "account_id": "bigint",
        "statement_month": "date",
        "pay_status": "int",
        "bill_amt": "double",
        "pay_amt": "double",
        "received_at": "timestamp",
    },
    "mortgage_loans": {
        "record_id": "bigint",
        "archive_year": "int",
        "respondent_id": "bigint",
        "county_name": "string",
        "edit_note": "string",
        "as_of_year": "int",
        "loan_type_name": "string",
        "property_type_name": "string",
        "loan_purpose_name": "string",
        "owner_occupancy_name": "string",
        "loan_amount_000s": "int",
        "preapproval_name": "string",
        "state_abbr": "string",
        "applicant_race_name_1": "string",
        "applicant_sex_name": "string",
        "applicant_income_000s": "int",
        "purchaser_type_name": "string",
        "rate_spread": "double",
        "hoepa_status": "int",
        "lien_status_name": "string",
        "agency_abbr": "string",
        **TRACT_COLUMNS,
    },
    "mortgage_archives": {
        "archive_year": "int",
        "file_name": "string",
        "has_end_record": "boolean",
        "crc_stored": "string",
        "crc_read": "string",
    },
    "loan_applications": {
        "sk_id_curr": "bigint",
        "target_flag": "int",
        "code_gender": "string",
        "name_contract_type": "string",
        "name_income_type": "string",
        "name_education_type": "string",
        "occupation_type": "string",
        "fondkapremont_mode": "string",
        **dict.fromkeys(
            ("cnt_children", "cnt_fam_members", "days_birth", "days_employed"), "int"
        ),
        **dict.fromkeys(
            ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"),
            "double",
        ),
        **dict.fromkeys(RATING_COLUMNS + BUILDING_COLUMNS, "double"),
    },
    "holdout_scores": {
        "case_id": "bigint",
        "model_name": "string",
        "stage": "string",
        "score": "double",
        "defaulted": "int",
        "sex": "string",
        "age_group": "string",
    },
    "scoring_log": {
        "request_id": "bigint",
        "scored_at": "timestamp",
        "received_at": "timestamp",
        "branch_id": "bigint",
        "model_name": "string",
        "score": "double",
        "sex": "string",
        "age": "int",
        "pay_0": "int",
        "error_text": "string",
    },
    "repayment_outcomes": {
        "outcome_id": "bigint",
        "request_id": "bigint",
        "reported_at": "timestamp",
        "defaulted": "int",
    },
    "linear_terms": {
        "feature": "string",
        **dict.fromkeys(("fill_value", "center", "spread", "coefficient"), "double"),
    },
    "additive_bins": {
        "feature": "string",
        "bin_no": "int",
        "lower_edge": "double",
        "effect": "double",
    },
    "tree_nodes": {
        "node_id": "bigint",
        "tree_no": "int",
        "node_depth": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "missing_left": "boolean",
        "left_id": "bigint",
        "right_id": "bigint",
        "leaf_value": "double",
        "cover": "bigint",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def file_listing(table: DataFrame) -> dict[str, Any]:
    """Return a snapshot of a table's current input files and their fingerprint."""
    return {
        "files": table.inputFiles(),
        "stamp": files.fingerprint_files(table.sparkSession, table.inputFiles()),
    }


def rows_since(table: DataFrame, listing: Mapping[str, Any]) -> DataFrame:
    """Return rows from files added since a ``file_listing`` snapshot, or all rows if the table was rewritten."""
    spark = table.sparkSession
    current = set(table.inputFiles())
    seen = set(listing["files"])
    if (
        not seen <= current
        or files.fingerprint_files(spark, listing["files"]) != listing["stamp"]
    ):
        return table
    return (
        spark.read.schema(table.schema).parquet(*map(unquote, current - seen))
        if current - seen
        else table.limit(0)
    )
