"""Read and write the prepared accounts file, falling back to synthetic accounts when it is missing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from evenlend.settings import SEED
from evenlend.sources import files
from evenlend.sources.sinks import CSV_OPTIONS, Outputs
from evenlend.sources.synthetic import CATEGORY_SHARES, generate_accounts
from evenlend.sources.tables import SCHEMAS, to_ddl

logger = logging.getLogger(__name__)

PREPARED_NAME = "prepared_accounts"
PREPARED_COLUMNS = SCHEMAS["card_accounts"] | dict.fromkeys(CATEGORY_SHARES, "string")
DEFAULT_SYNTHETIC_ROWS = 6_000


@dataclass(frozen=True)
class LoadedAccounts:
    """Recoded accounts and their origin: 'table', 'prepared', 'cache' or 'generated'."""

    accounts: DataFrame
    origin: str

    @property
    def is_synthetic(self) -> bool:
        return self.origin in ("cache", "generated")


def write_prepared_accounts(accounts: DataFrame, output_dir: str) -> None:
    """Write recoded accounts to ``output_dir`` as the prepared CSV that ``load_accounts`` reads."""
    Outputs(accounts.sparkSession, output_dir).write(
        accounts.select(*PREPARED_COLUMNS), PREPARED_NAME, "csv"
    )


def load_accounts(
    spark: SparkSession,
    data_dir: str,
    force_synthetic: bool = False,
    n_rows: int = DEFAULT_SYNTHETIC_ROWS,
    seed: int = SEED,
) -> LoadedAccounts:
    """Load the prepared CSV, falling back to synthetic accounts that are generated and cached on first use.

    ``force_synthetic`` generates new accounts without reading or writing ``data_dir``. The cache is keyed by
    ``n_rows`` and ``seed``, so changing either never returns stale rows.
    """
    reader = spark.read.schema(to_ddl(PREPARED_COLUMNS))
    csv_path = f"{data_dir}/{PREPARED_NAME}.csv"
    if not force_synthetic and files.exists(spark, csv_path):
        return LoadedAccounts(
            reader.csv(csv_path, mode="FAILFAST", enforceSchema=False, **CSV_OPTIONS),
            "prepared",
        )

    logger.warning(
        "Using %d synthetic stand-in accounts; results say nothing about real borrowers",
        n_rows,
    )
    if force_synthetic:
        return LoadedAccounts(generate_accounts(spark, n_rows, seed), "generated")
    cache_name = f"synthetic_accounts_{n_rows}_rows_seed_{seed}"
    if files.exists(spark, f"{data_dir}/{cache_name}.parquet/_SUCCESS"):
        return LoadedAccounts(
            reader.parquet(f"{data_dir}/{cache_name}.parquet"), "cache"
        )
    return LoadedAccounts(
        Outputs(spark, data_dir).store(
            generate_accounts(spark, n_rows, seed), cache_name
        ),
        "generated",
    )
