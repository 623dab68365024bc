import re
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from evenlend.llm.frames import salted_join, store_briefly
from evenlend.llm.key_index import KeyIndex
from evenlend.llm.parcels import partition_records, deserialize_blocks, serialize_block
from evenlend.llm.ragged import Ragged
from evenlend.llm.tasks import iter_slices
from evenlend.llm.word_cache import WordCache
from evenlend.llm.words import extract_alphanumeric_words, split_on_whitespace


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB \t\n\x0b\x00é\u00a0", max_size=40), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words_per_text = [re.findall(r"[^ \t-\r]+", text.lower()) for text in texts]
    hashes = split_on_whitespace(pa.array(texts, pa.string())).hashed()
    all_words = [word for words in words_per_text for word in words]
    assert hashes.lengths.tolist() == list(map(len, words_per_text))
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )


def test_word_hash_is_independent_of_position():
    line = "a eightlet nineletts " + "long" * 9 + " word "
    single, repeated = (
        split_on_whitespace(pa.array([line * n_repeats])).hashed().values
        for n_repeats in (1, 9_000)
    )
    assert repeated.tolist() == single.tolist() * 9_000


def test_extract_alphanumeric_words_ignores_case_and_punctuation():
    hashes = extract_alphanumeric_words(
        pa.array(["“Élan”, she said—twice!", "élan SHE said twice"])
    ).hashed()
    assert hashes.sequence(0).tolist() == hashes.sequence(1).tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.integers(-(2**63), 2**63 - 1),
            st.integers(2**24 - 3, 2**24 + 1),
        )
    )
)
def test_partitioned_records_round_trip(records):
    partition_ids, *columns = np.array(records, np.int64).reshape(-1, 3).T.copy()
    blocks = partition_records(partition_ids, columns)
    assert blocks["address"].to_pylist() == sorted(set(partition_ids))
    deserialized = zip(
        *(
            column.view(np.int64).tolist()
            for column in deserialize_blocks(blocks["parcel"], 2)
        )
    )
    assert list(deserialized) == [
        record[1:] for record in sorted(records, key=lambda record: record[0])
    ]


def test_partition_records_reuses_compressor_and_matches_serialize_block():
    partition_ids = np.arange(640) % 64
    values = 1 << partition_ids.view(np.uint64)
    with patch.object(
        zstandard, "ZstdCompressor", wraps=zstandard.ZstdCompressor
    ) as mock_compressor:
        blocks = partition_records(partition_ids, [values])["parcel"].to_pylist()
    assert blocks == [
        serialize_block([values[partition_ids == partition_id]])
        for partition_id in range(64)
    ]
    assert mock_compressor.call_count == 1


LOW_BIT_COLLISION_STRATEGY = st.builds(
    lambda high, low: high << 61 | low, st.integers(0, 7), st.integers(0, 3)
)


@settings(deadline=None, database=None)
@given(
    st.lists(LOW_BIT_COLLISION_STRATEGY, unique=True),
    st.lists(LOW_BIT_COLLISION_STRATEGY),
)
def test_key_index_resolves_low_bit_collisions(keys, lookup_keys):
    positions = KeyIndex(np.array(keys, np.uint64)).places(
        np.array(lookup_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


def test_iter_slices_bounds_size_and_preserves_rows():
    texts = ["x" * 40, None, "y" * 500, *["z" * 30] * 20]
    slices = [
        column.to_pylist()
        for (column,) in iter_slices([pa.record_batch({"text": texts})], max_bytes=100)
    ]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(sum(map(len, slice_texts[:-1])) < 100 for slice_texts in slices)


def test_word_cache_returns_correct_results_when_full():
    cache = WordCache(pa.binary(), max_bytes=30)
    for text in ("a b a c", "c d e f g a", "h i j k", "a b", ""):
        data = Ragged.of_bytes(pa.array([text]))
        results, _ = cache.map(data, data.values == ord(" "), lambda words: words)
        assert b"".join(results.to_pylist()).decode() == text


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(4_000).withColumn(
        "key", greatest(col("id") - 3_900, lit(0))
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", spread_by="id"
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id()).agg(count("*")).collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 2_000


def test_temporary_table_is_deleted_on_exit(spark):
    with store_briefly(spark.range(5), "numbers") as numbers_df:
        file = Path(urlsplit(numbers_df.inputFiles()[0]).path)
        assert numbers_df.count() == 5
    assert not file.parent.exists() and file.parent.parent.exists()
