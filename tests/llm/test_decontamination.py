import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenlend.llm import queries
from evenlend.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    MatchRule,
    find_contamination,
    smith_waterman,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    prose,
    sorted_rows,
    table,
)

# Synthetic benchmark items.
QUESTION = "Which of the three ferries leaves the northern harbour first when the tide turns before dawn in winter"
TEMPLATE = "read the following text and then choose the best answer"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, prose(2, 300, 10**6)),
    (3, f"{TEMPLATE} {prose(3, 14, 10**6)}"),
    (4, None),
    (5, "one"),
]

WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=14)


def create_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_smith_waterman_matches_naive_recurrence(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        pair_score = MATCH if item[i] == passage[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + pair_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    expected = (scores.max(), *np.unravel_index(scores.argmax(), scores.shape))
    assert smith_waterman(np.array(item), np.array(passage)) == expected


@pytest.mark.parametrize("portion_bytes", [2**20, 700])
def test_flags_only_contaminated_documents(spark, portion_bytes):
    edited = "Which of the 3 ferries leaves the northern port first, when the tide finally turns before dawn"
    excerpt = " ".join(BENCHMARK_ITEMS[1][1].split()[100:140])
    long_text = prose(9, 40_000)
    rows = [
        (100, f"🙂 Éa: “{QUESTION.upper()}?” {prose(1, 50)}"),
        (101, edited),
        (102, f"{long_text} {excerpt} {long_text}"),
        (103, f"{edited} {prose(1, 500)} {QUESTION}"),
        (104, "the three ferries are in the northern harbour"),
        (None, QUESTION),
        *[(105, QUESTION)] * 40,
        *((200 + i, f"{TEMPLATE} {prose(i, 30)}") for i in range(20)),
        *(
            (300 + i, f"{TEMPLATE.removesuffix(' answer')} {prose(i, 30)}")
            for i in range(20)
        ),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    exact_match = (1, 36, 1.0)
    question_start = len(rows[3][1]) - len(QUESTION)
    expected = [
        (100, *exact_match, 7, 7 + len(QUESTION)),
        (101, 1, 25, 25 / 36, 0, len(edited)),
        (102, 2, 80, 80 / 600, len(long_text) + 1, len(long_text) + 1 + len(excerpt)),
        (103, *exact_match, question_start, question_start + len(QUESTION)),
        (None, *exact_match, 0, len(QUESTION)),
        *[(105, *exact_match, 0, len(QUESTION))] * 40,
        # The ten template words cover over 40% of their item, so they count as a match. Nine fall below the threshold.
        *((200 + i, 3, 20, 20 / 48, 0, len(TEMPLATE)) for i in range(20) if i != 10),
        # This document matches one more word of the item after the template.
        (210, 3, 21, 21 / 48, 0, len(f"{TEMPLATE} {prose(10, 2)}")),
    ]
    actual_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS * 2),
        portion_bytes=portion_bytes,
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)


@pytest.mark.parametrize("n_documents", [1, 3, 1_000])
def test_detects_edited_and_partial_copies_regardless_of_frequency(spark, n_documents):
    # The edits are synthetic. Each copy retains fewer than half of its item's trigrams.
    edited = "Which of the three boats leaves the northern port first when a tide turns after dawn in winter"
    excerpt = " ".join(BENCHMARK_ITEMS[1][1].split()[100:140])
    rows, expected = [], []
    for passage, match in ((edited, (1, 24, 24 / 36)), (excerpt, (2, 80, 80 / 600))):
        for doc_id in range(len(rows), len(rows) + n_documents):
            prefix = f"page {doc_id} says "
            rows.append((doc_id, f"{prefix}{passage} ends {doc_id}"))
            expected.append((doc_id, *match, len(prefix), len(prefix) + len(passage)))
    actual_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)


def test_matches_brute_force_alignment_of_pairs_sharing_a_trigram(spark):
    rng = np.random.default_rng(1)
    items, texts = (
        [rng.integers(0, 9, rng.integers(8, 24)) for _ in range(n)] for n in (12, 400)
    )
    scores = [
        (doc_id, item_id, smith_waterman(item, text).score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if set(zip(item, item[1:], item[2:])) & set(zip(text, text[1:], text[2:]))
    ]
    expected = [
        row
        for row in scores
        if row[2] >= MATCH * MatchRule().min_similarity * len(items[row[1]])
    ]
    doc_rows, item_rows = (
        [(i, " ".join(map(str, words))) for i, words in enumerate(dataset)]
        for dataset in (texts, items)
    )
    actual_df = find_contamination(
        create_documents_df(spark, doc_rows), create_benchmark_df(spark, item_rows)
    )
    assert 0 < len(expected) < len(scores)
    assert sorted_rows(row[:3] for row in actual_df.collect()) == sorted_rows(expected)


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), ([(1, QUESTION)], []), ([(1, None)], BENCHMARK_ITEMS[3:])],
)
def test_empty_inputs_return_no_matches(spark, rows, items):
    assert (
        find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_benchmark_leaks_include_all_substring_matches(spark, data_dir):
    normalized_exprs = ", ".join(
        rf"regexp_replace(lower({alias}.text), '[^\pL\pN]+', '', 'g')" for alias in "db"
    )
    sql = f"SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains({normalized_exprs})"
    exact_matches = set(run_corpus_sql(data_dir, sql))
    actual = {row[:2] for row in queries.benchmark_leaks(spark, data_dir).collect()}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.1 * len(exact_matches)
    )
