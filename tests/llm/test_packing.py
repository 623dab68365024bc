import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import numpy as np
import pytest

from evenlend.llm import packing, queries
from evenlend.llm.cutting_stock import solve_lp_relaxation, round_plan
from evenlend.llm.tokenizing import ID_DTYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    prose,
)
from tests.llm.test_token_files import PATH, ids_of


def places(plan):
    slot_counts = Counter()
    for pattern, count in plan.items():
        for length in pattern:
            slot_counts[length] += count
    return slot_counts


def solve_lp_brute_force(histogram, capacity):
    """Return the linear program's optimum by enumerating every basis of feasible cutting patterns."""
    lengths, demand = np.array(list(histogram.items())).T
    candidates = product(*(range(capacity // length + 1) for length in lengths))
    patterns = [pattern for pattern in candidates if 0 < lengths @ pattern <= capacity]
    bases = np.array(list(combinations(patterns, len(lengths))), float).swapaxes(1, 2)
    solutions = np.linalg.solve(bases[np.abs(np.linalg.det(bases)) > 0.5], demand)
    return solutions[(solutions > -1e-9).all(axis=1)].sum(axis=1).min()


def validate_and_get_sequence_sizes(pieces, capacity):
    """Return sequence sizes, asserting that IDs are consecutive and each sequence is gap-free and within capacity."""
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id].append(piece)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence in by_sequence.values():
        assert [piece.offset + piece.length for piece in sequence] == list(
            accumulate(piece.length for piece in sequence)
        )
    sizes = [
        sum(piece.length for piece in by_sequence[sequence_id])
        for sequence_id in range(len(by_sequence))
    ]
    assert max(sizes) <= capacity
    return sizes


@pytest.mark.parametrize("seed", range(25))
def test_column_generation_finds_the_optimum(seed):
    rng = np.random.default_rng(seed)
    histogram = {
        length: int(rng.integers(1, 90))
        for length in rng.choice(range(11, 38), 4, False).tolist()
    }
    plan = solve_lp_relaxation(histogram, 50, gap=0)
    assert all(sum(pattern) <= 50 for pattern in plan)
    assert places(plan) == pytest.approx(histogram)
    assert sum(plan.values()) == pytest.approx(solve_lp_brute_force(histogram, 50))


def test_solves_and_rounds_textbook_cutting_stock_example():
    histogram = {45: 97, 36: 610, 31: 395, 14: 211}
    plan = solve_lp_relaxation(histogram, 100, gap=0)
    assert sum(plan.values()) == pytest.approx(452.25)
    rounded = round_plan(plan, histogram)
    assert places(rounded) <= Counter(histogram) and sum(
        rounded.values()
    ) > 452.25 - len(histogram)


def test_packs_each_token_exactly_once_for_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "TAILS_PER_LANE", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        " a" * 63,
        *(prose(n, n) for n in range(80)),
        *["a common length"] * 60,
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another text"), (None, "no id")]
    pieces_df = packing.pack_documents(
        create_documents_df(spark, rows), PATH, capacity=64
    ).cache()

    pieces = pieces_df.collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, ID_DTYPE).tolist(), piece.start
        )
    )
    tokenized = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized
        for indexed_token in enumerate(ids)
    )

    sizes = validate_and_get_sequence_sizes(pieces, 64)
    sequences = sorted(packing.assemble_sequences(pieces_df).collect())
    assert [sum(sequence.lengths) for sequence in sequences] == sizes
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(
        piece.ids for piece in sorted_pieces
    )


@pytest.mark.parametrize("max_padding, stride", [(0.02, 60), (1.0, 100)])
def test_splits_remainders_only_when_padding_exceeds_limit(max_padding, stride):
    assert list(packing.plan_placements({60: 10}, 100, max_padding))[1:] == [
        (60, 0, 10, 0, stride)
    ]


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(create_documents_df(spark, []), PATH).collect() == []


def test_packs_corpus_with_under_one_percent_padding(spark, tiny_dir):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in run_corpus_sql(
            tiny_dir, "SELECT doc_id, text FROM documents"
        )
    }
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, ID_DTYPE))
    sizes = validate_and_get_sequence_sizes(pieces, 1024)
    assert sum(sizes) == sum(map(len, ids_by_doc.values())) > 0.99 * 1024 * len(sizes)
