"""Build each document's set of word shingles, sorted by ascending exact document frequency.

Documents are hash-partitioned into blocks. Each block emits one partial count per distinct shingle and receives the
global frequency of those that occur in more than one document. A shingle present in every document therefore shuffles
only one record per block. Shingles unique to one document sort first and cannot match, so only their count is kept.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from evenlend.llm.frames import (
    hash_bucket,
    choose_num_partitions,
    store,
    total_text_bytes,
)
from evenlend.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    assign_partitions,
    partition_records,
    deserialize_blocks,
)
from evenlend.llm.ragged import Ragged
from evenlend.llm.tasks import SLICE_BYTES
from evenlend.llm.words import ngram_keys, build_ngrams, mix64, split_on_whitespace


class Similarity(NamedTuple):
    """Match criterion: two sets of ``n_words``-word shingles match if their Jaccard similarity is >= ``threshold``.

    The methods use only integer arithmetic and accept both NumPy arrays and Spark columns.
    """

    n_words: int
    threshold: Fraction

    def may_link[T: (np.ndarray, Column)](self, overlap: T, size: T) -> T:
        """Return whether a set of ``size`` shingles could reach the threshold by sharing ``overlap`` of them."""
        return overlap * self.threshold.denominator >= size * self.threshold.numerator

    def links[T: (np.ndarray, Column)](self, overlap: T, total_size: T) -> T:
        """Return whether two sets with this ``overlap``, whose sizes sum to ``total_size``, meet the threshold."""
        return self.may_link(overlap, total_size - overlap)


def build_shingle_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``set_id`` and ``shared`` for each input row.

    The last two are null unless the document shares enough shingles with the corpus to be a match candidate:

    - ``set_id``: a 128-bit fingerprint, equal for identical sets;
    - ``shared``: the shingles that also occur in another document, rarest first. Populated only once per distinct
      set within a block.
    """
    n_blocks = choose_num_partitions(
        docs.sparkSession, total_text_bytes(docs), SLICE_BYTES
    )
    bucketed_docs = docs.select(
        "doc_id", "text", hash_bucket(n_blocks, "doc_id", "text").alias("block")
    )
    blocks = bucketed_docs.repartition("block").groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, sets = _shingle_block(block, similarity.n_words)
        block_ids = np.full(len(shingles), block["block"][0].as_py())
        return partition_records(
            assign_partitions(shingles, n_blocks),
            [shingles, np.bincount(sets.values), block_ids],
        )

    doc_freqs = (
        blocks.applyInArrow(count_shingles, SHUFFLE_BLOCK_SCHEMA)
        .groupBy("address")
        .applyInArrow(_count_shared_shingles, SHUFFLE_BLOCK_SCHEMA)
    )
    added_fields = StructType.fromDDL(
        "n_shingles long, set_id binary, shared array<long>"
    )
    schema = StructType([bucketed_docs.schema["doc_id"], *added_fields])
    sorted_sets = blocks.cogroup(doc_freqs.groupBy("address")).applyInArrow(
        partial(_sort_by_frequency, similarity), schema
    )
    return store(sorted_sets, "shingle_sets")


def _shingle_block(block: pa.Table, n_words: int) -> tuple[np.ndarray, Ragged]:
    """Return a block's sorted distinct shingles, and each document's set as sorted indices into them."""
    words = split_on_whitespace(block["text"].combine_chunks().fill_null("")).hashed()
    # A text shorter than n_words has a single shingle, which ends at its last word.
    is_shingle = words.positions() >= np.repeat(
        np.minimum(words.lengths, n_words) - 1, words.lengths
    )
    shingles, shingle_indices = np.unique(
        ngram_keys(build_ngrams(words, n_words))[is_shingle], return_inverse=True
    )
    pairs = np.sort(words.owners()[is_shingle] << 32 | shingle_indices)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return shingles, Ragged(
        pairs & (2**32 - 1), np.searchsorted(pairs, np.arange(len(block) + 1) << 32)
    )


def _count_shared_shingles(reports: pa.Table) -> pa.Table:
    shingles, counts, block_ids = deserialize_blocks(reports["parcel"], 3)
    shingle_indices, _ = pd.factorize(shingles)
    doc_freqs = np.bincount(shingle_indices, counts).astype(np.int64)[shingle_indices]
    is_shared = doc_freqs > 1
    return partition_records(
        block_ids[is_shared].view(np.int64), [shingles[is_shared], doc_freqs[is_shared]]
    )


def _sort_by_frequency(
    similarity: Similarity, block: pa.Table, replies: pa.Table
) -> pa.Table:
    shingles, sets = _shingle_block(block, similarity.n_words)
    shared_shingles, shared_doc_freqs = deserialize_blocks(replies["parcel"], 2)
    doc_freqs = np.ones(len(shingles), np.int64)
    doc_freqs[np.searchsorted(shingles, shared_shingles)] = shared_doc_freqs

    is_shared = doc_freqs[sets.values] > 1
    is_candidate = (sets.lengths > 0) & similarity.may_link(
        sets.sums(is_shared), sets.lengths
    )
    fingerprints = np.column_stack(
        [sets.sums(keys[sets.values]) for keys in (shingles, mix64(shingles))]
    )
    is_canonical = is_candidate & ~pd.DataFrame(fingerprints).duplicated().to_numpy()

    shared = sets.where(is_shared & np.repeat(is_canonical, sets.lengths))
    sorted_shingles = shingles[
        shared.values[np.lexsort((doc_freqs[shared.values], shared.owners()))]
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sets.lengths,
            "set_id": pa.array(
                [row.tobytes() for row in fingerprints], pa.binary(), mask=~is_candidate
            ),
            "shared": pa.ListArray.from_arrays(
                shared.offsets,
                sorted_shingles.view(np.int64),
                mask=pa.array(~is_canonical),
            ),
        }
    )
