import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenlend.llm import queries, simple8b
from evenlend.llm.ragged import Ragged, lengths_to_offsets
from evenlend.llm.token_files import (
    BLOCK_IDS,
    encode_documents,
    read_token_files,
    write_token_files,
)
from evenlend.llm.tokenizing import (
    BYTE_BPE_FILE,
    ID_DTYPE,
    TextEncoder,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    prose,
)

PATH = resolve_tokenizer_path(BYTE_BPE_FILE)
TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = TextEncoder(Path(PATH).read_text(encoding="utf-8"))


def ids_of(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def make_ragged_array(blocks):
    return Ragged(
        np.array(sum(blocks, []), np.uint32), lengths_to_offsets(list(map(len, blocks)))
    )


CHARACTERS = " \n\t\r\x1c\x85\u00a0\u1680\u2003\u205f\u3000aé1'.🙂"
FRAGMENT_STRATEGY = st.sampled_from([*CHARACTERS, "  ", "'s", "the", "<|endoftext|>"])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join), min_size=1, max_size=6
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    ids = ENCODER.encode(pa.array(texts)).ended_with(0)
    assert [ids.sequence(i).tolist() for i in range(len(texts))] == list(
        map(ids_of, texts)
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(TOKENIZER.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config = json.dumps(config)
    text = "first line\nsecond line"
    expected = Tokenizer.from_str(config).encode(text).ids
    assert TextEncoder(config).encode(pa.array([text])).values.tolist() == expected


UINT_LIST_STRATEGY = st.integers(0, 32).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=70)
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(UINT_LIST_STRATEGY, max_size=4).map(lambda runs: sum(runs, [])),
        min_size=1,
        max_size=5,
    )
)
def test_simple8b_round_trip(blocks):
    ids = make_ragged_array(blocks)
    assert (
        simple8b.decode(simple8b.encode(ids), ids.lengths).tolist()
        == ids.values.tolist()
    )


@pytest.mark.parametrize("selector", range(2, 13))
def test_simple8b_packs_word_to_selector_capacity(selector):
    count = int(simple8b.COUNTS[selector])
    width = int(simple8b.WIDTHS[selector])
    words = simple8b.encode(make_ragged_array([[2**width - 2] * count])).values
    assert words.tolist() == [selector << 60 | 2 ** (count * width) - 1]


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    words = simple8b.encode(
        make_ragged_array([[0, 1, simple8b.ESCAPE_THRESHOLD + 9, 2, 3]])
    ).values
    assert words.tolist() == [
        10 << 60
        | sum(value << 10 * slot for slot, value in enumerate([1, 2, 0, 3, 4, 9]))
    ]


def test_runs_of_escapes_round_trip():
    ids = make_ragged_array([[simple8b.ESCAPE_THRESHOLD] * 180])
    words = simple8b.encode(ids)
    assert (words.values >> 60).tolist() == [0, 1]
    assert simple8b.decode(words, ids.lengths).tolist() == ids.values.tolist()


def test_block_decodes_independently():
    ids = np.random.default_rng(1).integers(0, 50_257, 3 * BLOCK_IDS).tolist()
    words, offsets = encode_documents(make_ragged_array([ids]))
    block = words.values[offsets.values[1] : offsets.values[2]]
    decoded = simple8b.decode(
        Ragged(block, lengths_to_offsets([len(block)])), np.array([BLOCK_IDS])
    )
    assert decoded.tolist() == ids[BLOCK_IDS : 2 * BLOCK_IDS]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [*enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]), (3, "one"), (None, "no id")][
            ::-1
        ],
    ],
)
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, rows):
    output_dir = tmp_path / "tokens"
    write_token_files(create_documents_df(spark, rows), str(output_dir), PATH)
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    sorted_docs = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    assert [
        (row.doc_id, np.frombuffer(row.ids, ID_DTYPE).tolist()) for row in actual
    ] == [(doc_id, ids_of(text)) for doc_id, text in sorted_docs]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(row.n_tokens for row in actual)
    )
    doc_ids_per_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(output_dir.glob("part-*"))
    ]
    assert sum(doc_ids_per_file, []) == [doc_id for doc_id, _ in sorted_docs]


def test_index_offsets_are_contiguous_across_shards(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected, start = [], 0
    for doc_id, text in run_corpus_sql(
        tiny_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = np.array(ids_of(text), ID_DTYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_index(session, tiny_dir).collect()) == expected
