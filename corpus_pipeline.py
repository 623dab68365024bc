"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
returns only the columns of the ``documents`` table. Null and empty texts pass every filter, nulls in other columns
are preserved, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, length, struct, xxhash64

from evenlend.llm.decontamination import find_contamination
from evenlend.llm.jaccard_join import find_jaccard_clusters
from evenlend.llm.packing import pack_documents
from evenlend.llm.progress import ProgressTracker
from evenlend.llm.secret_scan import redact_live_secrets, scan_secrets
from evenlend.llm.tables import SCHEMAS, read_corpus_table
from evenlend.llm.tokenizing import BYTE_BPE_FILE, resolve_tokenizer_path
from evenlend.llm.toxicity import fit_toxicity_model
from evenlend.operators.joins import look_up
from evenlend.runtime import build_session
from evenlend.sources.sinks import Outputs

COLUMNS = tuple(SCHEMAS["documents"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the ``labels`` table and drop documents that score 0.5 or higher."""
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.score(docs, keep=COLUMNS).where(col("score") < 0.5).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster (Jaccard similarity >= 0.8 on five-word shingles).

    The row key includes a hash of all columns, so IDs may be null or non-unique. Identical rows are deduplicated.
    """
    key = struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64(*COLUMNS).alias("content"),
    )
    keyed = docs.select(*COLUMNS, key.alias("key"))
    clusters = find_jaccard_clusters(
        keyed.select(col("key").alias("doc_id"), "text"), n_words=5, threshold=0.8
    )
    canonical_keys = clusters.select(col("component_id").alias("key")).distinct()
    return (
        keyed.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select(*COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a match for any item in the ``benchmark`` table."""
    keyed = docs.select(
        *COLUMNS, struct("doc_id", xxhash64("text").alias("content")).alias("key")
    )
    texts = keyed.select(col("key").alias("doc_id"), "text")
    matches = find_contamination(texts, read_corpus_table(spark, sf_dir, "benchmark"))
    match_counts = matches.groupBy(col("doc_id").alias("key")).agg(
        count("*").alias("n_copies")
    )
    return (
        look_up(keyed, match_counts, ["key"]).where(isnull("n_copies")).select(*COLUMNS)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials that belong to a single source and update ``n_chars``. No documents are dropped."""
    with_length = docs.select(*COLUMNS, length("text").alias("old_length"))
    redacted = redact_live_secrets(with_length, scan_secrets(docs))
    return redacted.withColumn(
        "n_chars", col("n_chars") + length("text") - col("old_length")
    ).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into 1,024-token sequences, ready for ``assemble_sequences``."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet.

    Results are written to ``output_dir``, which defaults to a new subdirectory of the shared directory. Rerunning
    with the same ``output_dir`` resumes after the last completed stage.
    """
    docs, *side_tables = (
        read_corpus_table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    progress = ProgressTracker(
        Outputs.of(spark, "corpus_pipeline", output_dir), [docs, *side_tables]
    )
    for name, stage in STAGES:
        docs = progress.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="where each stage's table and progress.json go",
    )
    parser.add_argument(
        "--master", help="such as local[*]; by default the one given to spark-submit"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("evenlend").setLevel(logging.INFO)
    run(build_session(args.master), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
