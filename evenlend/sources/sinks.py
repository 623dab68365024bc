"""Write job outputs. Each table gets a subdirectory of the job's output directory and is overwritten on rerun."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from evenlend.runtime import run_concurrently, materialize, resolve_output_dir
from evenlend.sources import files

# Use standard CSV quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Outputs:
    """A job's output directory. Table ``name`` in format ``csv`` is stored at ``<folder>/<name>.csv``."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> Outputs:
        """Use ``output_dir`` if given, otherwise a new directory under the cluster's shared directory."""
        return cls(spark, resolve_output_dir(spark, job_name, output_dir))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> Outputs:
        return Outputs(self.spark, self.path(name))

    def write(
        self,
        df: DataFrame,
        name: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a table of any size in parallel, overwriting existing output."""
        writer = (
            df.write.mode("overwrite").format(file_format).partitionBy(*partition_by)
        )
        writer.options(
            **(CSV_OPTIONS if file_format == "csv" else {"ignoreNullFields": False})
        ).save(self.path(f"{name}.{file_format}"))

    def store(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads from the written files."""
        self.write(df, name, partition_by=partition_by)
        stored_df = self.spark.read.schema(df.schema).parquet(
            self.path(f"{name}.parquet")
        )
        return stored_df.select(*df.columns) if partition_by else stored_df

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the output directory."""
        return self.spark.read.parquet(self.path(f"{name}.parquet"))

    def report(
        self,
        df: DataFrame,
        name: str,
        *file_formats: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Materialize a table once, write it in each format and return it."""
        table = materialize(df)
        run_concurrently(
            self.spark,
            *(
                partial(self.write, table, name, fmt, partition_by)
                for fmt in file_formats
            ),
        )
        return table

    def write_document(self, document: Mapping[str, Any], name: str) -> None:
        """Write a summary as a single JSON file."""
        files.write_document(self.spark, self.path(f"{name}.json"), document)

    def has_document(self, name: str) -> bool:
        return files.exists(self.spark, self.path(f"{name}.json"))

    def read_document(self, name: str) -> dict[str, Any]:
        return files.read_document(self.spark, self.path(f"{name}.json"))
