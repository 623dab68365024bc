import zlib

import numpy as np
import pyarrow as pa
import pytest

from evenlend.llm import queries
from evenlend.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    tokenize_stems_and_suffixes,
)
from evenlend.llm.words import build_ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    prose,
    table,
)

# Toxic examples are synthetic: words with the stem "grump", and a bigram of two otherwise harmless words.
NON_TOXIC_TEXTS = [
    f"{prose(n, 20)} soggy {prose(n + 500, 20)} turnip {prose(n + 999, 20)}"
    for n in range(1, 200)
]
TOXIC_WORD_TEXTS = [
    f"{prose(n, 20)} grump{n} {prose(n + 500, 20)}" for n in range(200, 240)
]
TOXIC_PHRASE_TEXTS = [
    f"{prose(n, 20)} soggy turnip {prose(n + 500, 20)}" for n in range(240, 280)
]
TEXTS = NON_TOXIC_TEXTS + TOXIC_WORD_TEXTS + TOXIC_PHRASE_TEXTS


def create_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        (doc_id, int(doc_id >= len(NON_TOXIC_TEXTS))) for doc_id in range(len(TEXTS))
    ]
    edge_case_labels = [(None, 1), (0, None), (0, 0), (250, 0), (900, 0), (901, 1)]
    docs_df = create_documents_df(
        spark, [*enumerate(TEXTS), (0, TEXTS[0]), (900, None), (None, "no id")]
    )
    return fit_toxicity_model(
        docs_df, create_labels_df(spark, labels + edge_case_labels)
    )


def test_probabilities_sum_to_one_for_each_model_and_context(model):
    tokens = tokenize_stems_and_suffixes(pa.array([*TEXTS, "never seen before"]))
    next_tokens = np.append(
        model.vocabulary, np.setdiff1d(tokens.values, model.vocabulary)[0]
    )
    contexts = np.array(build_ngrams(tokens, 2)).T
    for context in [*contexts[:30], *contexts[-90:], np.zeros(2, np.uint64)]:
        ngrams = [*(np.full(len(next_tokens), token) for token in context), next_tokens]
        assert model.probabilities(ngrams).sum(axis=1) == pytest.approx(
            [1, 1], abs=1e-12
        )


def test_detects_unseen_word_forms_and_toxic_phrases(model):
    insertions = ["GRUMPIEST!", "soggy turnip", "turnip w1 soggy", "unheard words"]
    scores, *_ = model.judge(
        pa.array(
            [f"{prose(5_000, 15)} {words} {prose(5_001, 15)}" for words in insertions]
        )
    )
    assert (scores >= 0.5).tolist() == [True, True, False, False]


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    texts = pa.array([*TEXTS, *EDGE_CASE_TEXTS[1:]])
    np.testing.assert_array_equal(loaded.judge(texts), model.judge(texts))


def test_scores_every_edge_case_row(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    scores = model.score(
        create_documents_df(spark, rows), keep=["doc_id", "score"]
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score < 0.5 for row in scores)
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, marks):
    docs_df = create_documents_df(spark, enumerate([None, *TEXTS[:5]]))
    assert all(
        row.score < 0.5
        for row in fit_toxicity_model(docs_df, create_labels_df(spark, marks))
        .score(docs_df)
        .collect()
    )


def test_holdout_recall_and_false_positive_rate(spark, data_dir):
    labels_by_id = dict(run_corpus_sql(data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert np.mean([predicted for label, predicted in outcomes if label]) >= 0.75
    assert np.mean([predicted for label, predicted in outcomes if not label]) <= 0.02
