"""Schemas and reader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenlend.sources.tables import to_ddl, table_path

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))
