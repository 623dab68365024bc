"""Queries that run each operator on a full corpus table and summarize the results for comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from evenlend.llm.decontamination import find_contamination
from evenlend.llm.frames import store
from evenlend.llm.jaccard_join import find_jaccard_clusters
from evenlend.llm.katz import fit_katz_model
from evenlend.llm.packing import pack_documents
from evenlend.llm.pages.extraction import generate_training_pages, fit_extractor
from evenlend.llm.secret_scan import scan_secrets
from evenlend.llm.tables import read_corpus_table
from evenlend.llm.token_counts import UnigramVocabulary, count_tokens
from evenlend.llm.token_files import read_token_files, write_token_files
from evenlend.llm.tokenizing import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from evenlend.llm.top_k import quantized_vectors, top_k_inner_products
from evenlend.llm.toxicity import fit_toxicity_model
from evenlend.runtime import resolve_output_dir

GENERIC_SECRET_KINDS = ("assign", "access", "hex")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    texts = fit_extractor(generate_training_pages(spark)).extract(
        read_corpus_table(spark, data_dir, "pages")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by integer inner product for each embedding whose id is a multiple of 100."""
    vectors = quantized_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The labels of 20% of the documents are held out for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = fit_toxicity_model(docs, labels.where(~_is_held_out(5))).score(docs)
    return scores.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_BPE_FILE),
    )
    return _replace_ids_with_checksum(chunks)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's generic secret pattern matches and its live credentials from any pattern.

    ``spans`` lists both as ``kind:start:end``, using the kind ``live`` for credentials. ``base_sha256`` hashes only
    the generic matches. ``n_examples`` counts the findings whose value is widely copied.
    """
    kinds = array(*map(lit, (*GENERIC_SECRET_KINDS, "live")))

    def build_span(kind: Column, start: Column, end: Column) -> Column:
        label = concat_ws(":", kind, start, end).alias("label")
        return struct(
            start.alias("start"), array_position(kinds, kind).alias("kind_no"), label
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(spans)["label"], ",")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    generic = transform(
        filter_findings("kind", *GENERIC_SECRET_KINDS),
        lambda x: build_span(x.kind, x.start, x.end),
    )
    live = transform(
        filter_findings("verdict", "live"),
        lambda x: build_span(x.verdict, x.value_start, x.value_end),
    )
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in GENERIC_SECRET_KINDS
        ),
        sha2(format_spans(generic), 256).alias("base_sha256"),
        format_spans(concat(generic, array_distinct(live))).alias("spans"),
        size(array_distinct(live)).cast("long").alias("n_live"),
        size(filter_findings("verdict", "example")).cast("long").alias("n_examples"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz trigram model and a unigram baseline.

    Both models are trained on 90% of the documents.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_katz_model(docs.where(~_is_held_out(10)))
    baseline = store(model.vocabulary.additive_scores(docs), "baseline_scores")
    scores = model.score(docs).withColumnRenamed("doc_id", "scored_id")
    return baseline.join(scores, col("doc_id").eqNullSafe(col("scored_id"))).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 3-word shingle sets have Jaccard similarity >= 0.9."""
    return find_jaccard_clusters(
        read_corpus_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of a benchmark item in the documents, with its alignment score and position."""
    return find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset and checksum."""
    path = resolve_output_dir(spark, "token_files", output_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(BYTE_BPE_FILE),
    )
    return _replace_ids_with_checksum(read_token_files(spark, path))


def _is_held_out(n_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_buckets == 0


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
