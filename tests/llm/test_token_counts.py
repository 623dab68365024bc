from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from evenlend.llm import queries
from evenlend.llm.token_counts import (
    SPACE_MARK,
    PieceCounter,
    UnigramVocabulary,
    count_tokens,
)
from evenlend.llm.tokenizing import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    prose,
    sorted_rows,
)

PATH = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
VOCABULARY = UnigramVocabulary.from_sentencepiece(PATH)


def build_reference_model(vocabulary):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram(
        [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()],
        0,
        vocabulary.byte_fallback,
    )


def expected_counts(rows):
    model = build_reference_model(VOCABULARY)
    normalize = SentencePieceProcessor(model_file=PATH).normalize
    return sorted_rows(
        (doc_id, len(model.tokenize(normalize(text or "")))) for doc_id, text in rows
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text(f"ab{SPACE_MARK}", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("aab é", min_size=1, max_size=14), min_size=1, max_size=5),
)
def test_counts_match_tokenizers_library_with_tied_scores(scores, byte_fallback, texts):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    model = build_reference_model(vocabulary)
    expected = [
        len(model.tokenize(f" {text}".replace(" ", SPACE_MARK))) for text in texts
    ]
    assert PieceCounter(vocabulary).count(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize("score_of_pair, n_tokens", [(-2.0, 2), (-2.1, 3)])
def test_tie_break_prefers_longer_last_piece(score_of_pair, n_tokens):
    vocabulary = UnigramVocabulary(
        {SPACE_MARK: -1.0, "a": -1.0, "b": -1.0, "ab": score_of_pair}
    )
    assert PieceCounter(vocabulary).count(pa.array(["ab"])).tolist() == [n_tokens]


def test_counts_match_sentencepiece_in_unigram_mode():
    # Later protobuf fields override earlier ones, so the appended bytes set the trainer's model type to "unigram".
    model = SentencePieceProcessor(
        model_proto=Path(PATH).read_bytes() + bytes([0x12, 2, 0x18, 1])
    )
    texts = [
        "The quick brown fox jumps.",
        "internationalization\nrecommendations",
        "Größe déjà vu",
    ]
    assert PieceCounter(VOCABULARY).count(pa.array(texts)).tolist() == list(
        map(len, model.encode(texts))
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [*enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]), (3, ""), (None, "a")],
    ],
)
def test_handles_edge_case_rows(spark, rows):
    assert sorted_rows(
        count_tokens(create_documents_df(spark, rows), VOCABULARY).collect()
    ) == expected_counts(rows)


def test_corpus_token_counts_match_reference(spark, tiny_dir):
    rows = run_corpus_sql(tiny_dir, "SELECT doc_id, text FROM documents")
    assert sorted_rows(
        queries.unigram_token_counts(spark, tiny_dir).collect()
    ) == expected_counts(rows)
