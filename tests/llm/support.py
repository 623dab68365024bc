"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb

from evenlend.llm.tables import SCHEMAS
from evenlend.runtime import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "ids",
    "start",
    "length",
    "rank",
    "row",
    "block",
    "key",
    "node",
    "count",
    "word",
    "_text",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  words",
    "  leading and trailing  \n\n",
    "wide\u00a0 spaces\u2003\n\u3000 and \x1c controls\x00 here\x85 too",
    "it's <|endoftext|>  <|endoftext|> we'll 'll",
    "Ünïcödé İstanbul ſ 漢字 🙂 e\u0301",
    "x" * 5_000,
]


def prose(seed, n_words, vocab_size=2_000):
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns whose names conflict with the operators' internal ones."""
    return (
        create_small_df(spark, rows, schema)
        .selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .coalesce(3)
    )


def create_documents_df(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def sorted_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def run_corpus_sql(data_dir, sql, parameters=None):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.execute(sql, parameters).fetchall()
