import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from evenlend.llm import queries, queries_sql
from evenlend.llm.katz import KatzModel, fit_katz_model
from evenlend.llm.katz_tables import (
    LookupTable,
    good_turing_discounts,
    merge_ngram_counts,
)
from evenlend.llm.parcels import deserialize_blocks
from evenlend.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    create_documents_df,
    prose,
)

END, UNKNOWN = "", " "


class ReferenceKatzModel:
    """Dictionary-based reference implementation of Katz backoff."""

    def __init__(self, texts, order, k=5):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        count_freqs = Counter(
            (len(context), count)
            for context, counts in self.followers.items()
            for count in counts.values()
        )
        self.discounts = {}
        for n, r in count_freqs:
            if (
                r <= k
                and count_freqs[n, 1]
                and (correction := (k + 1) * count_freqs[n, k + 1] / count_freqs[n, 1])
                != 1
            ):
                discount = (
                    (r + 1) * count_freqs[n, r + 1] / count_freqs[n, r] / r - correction
                ) / (1 - correction)
                self.discounts[n, r] = discount if 0 < discount < 1 else 1
        self.seen_after, self.weight = cache(self.seen_after), cache(self.weight)

    def grams(self, text):
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        tokens = [END] * (self.order - 1) + words + [END]
        return zip(*(tokens[start:] for start in range(self.order)))

    def seen_after(self, context):
        counts = self.followers[context]
        discounted = {
            word: count * self.discounts.get((len(context), count), 1)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def lower(self, context, word):
        return (
            self.probability(context[1:], word)
            if context
            else word not in self.followers[()]
        )

    def weight(self, context):
        seen_probs = self.seen_after(context)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(self.lower(context, word) for word in seen_probs)
        )

    def probability(self, context, word):
        return self.seen_after(context).get(word) or self.weight(context) * self.lower(
            context, word
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(n, 60, 300) for n in range(60)),
    *(f"of the {prose(n, 1)} " * 9 for n in range(70)),
]
ROWS = [
    *enumerate([*TRAINING_TEXTS, prose(-1, 9_000, 900), "of the unheard of the"]),
    (3, "again"),
    (None, "no id"),
]


def expected_scores(order):
    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    scores = Counter()
    for doc_id, text in ROWS:
        scores[doc_id] += reference.score(text)
    return pytest.approx(dict(scores), rel=1e-8, abs=1e-7)


@pytest.fixture(scope="module")
def finely_sharded(spark):
    """Fit a model whose small size limits force hot contexts and n-grams at every order, and out-of-codebook words."""
    return fit_katz_model(
        create_documents_df(spark, enumerate(TRAINING_TEXTS)),
        shard_tokens=400,
        max_frequent=40,
    )


def test_good_turing_discounts_match_hand_computed_values():
    assert good_turing_discounts(np.array([0, 100, 30, 10])).tolist() == pytest.approx(
        [1, 3 / 7, 2 / 7, 1]
    )
    assert good_turing_discounts(np.zeros(4)).tolist() == [1, 1, 1, 1]


@pytest.mark.parametrize("order", [2, 3, 4, 5])
def test_ngram_counts_are_exact_for_any_code_width(order):
    rng = np.random.default_rng(order)
    limit = 2 ** (64 // order)
    ngrams = list(
        rng.choice(
            np.array([0, 1, limit - 1, limit, 2**64 - 1], np.uint64), (order, 5_000)
        )
    )
    counts = rng.integers(1, 4, 5_000)
    for weights, expanded_ngrams in (
        (None, ngrams),
        (counts.view(np.uint64), np.repeat(ngrams, counts, axis=1)),
    ):
        *distinct_ngrams, totals = merge_ngram_counts(ngrams, weights)
        assert sorted(zip(zip(*distinct_ngrams), totals)) == sorted(
            Counter(zip(*expanded_ngrams)).items()
        )


def test_only_ngrams_with_rare_words_are_counted_by_hash():
    codes = np.arange(1_000, dtype=np.uint64)
    codes[500] = 2**63
    with patch.object(pd, "factorize", wraps=pd.factorize) as mock_factorize:
        merge_ngram_counts([codes[:-2], codes[1:-1], codes[2:]])
    assert sum(len(call.args[0]) for call in mock_factorize.call_args_list) == 3


def test_lookup_table_finds_most_keys_without_rehashing():
    values = np.arange(1, 50_001)
    keys = mix64(values.view(np.uint64))
    with patch.object(
        pd.Index, "get_indexer", autospec=True, side_effect=pd.Index.get_indexer
    ) as mock_get_indexer:
        assert LookupTable.of(keys, values).find(keys)[0].tolist() == values.tolist()
    assert (
        sum(len(call.args[1]) for call in mock_get_indexer.call_args_list)
        < len(keys) / 4
    )


def test_scores_match_reference_regardless_of_partitioning(spark, finely_sharded):
    chunked_model = KatzModel(
        finely_sharded.vocabulary, finely_sharded.tables, portion_bytes=40_000
    )
    assert dict(
        chunked_model.score(create_documents_df(spark, ROWS)).collect()
    ) == expected_scores(3)


def test_save_and_load_preserve_scores_and_bucketing(
    spark, finely_sharded, tmp_path, capsys
):
    model_dir = str(tmp_path / "Ada's model")
    session = spark.newSession()
    finely_sharded.save(spark, model_dir)
    loaded = KatzModel.load(session, model_dir)
    assert dict(
        loaded.score(create_documents_df(session, ROWS)).collect()
    ) == expected_scores(3)
    assert all(
        tmp_path.name in file
        for table in loaded.tables
        for file in table.shards.inputFiles()
    )
    loaded.tables[-1].shards.groupBy("address").count().explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_for_other_ngram_orders(spark, order):
    model = fit_katz_model(create_documents_df(spark, enumerate(TRAINING_TEXTS)), order)
    assert dict(
        model.score(create_documents_df(spark, ROWS)).collect()
    ) == expected_scores(order)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    for context in [
        (END, END),
        ("of", "the"),
        ("w1", "w1"),
        ("unheard", "the"),
        ("un", "heard"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.followers[()], UNKNOWN]
        ) == pytest.approx(1)


def test_hot_context_is_spread_across_shards(finely_sharded):
    bigrams = finely_sharded.tables[1]
    shard_sizes = [
        len(deserialize_blocks([block], 3)[0])
        for block in bigrams.shards.toArrow()["grams"]
    ]
    assert len(bigrams.directory.hot_grams.keys) and max(shard_sizes) < 2 * np.mean(
        shard_sizes
    )


def test_handles_empty_corpus(spark):
    model = fit_katz_model(create_documents_df(spark, []), order=2)
    assert model.score(create_documents_df(spark, [(1, "any text")])).collect() == [
        (1, 0.0)
    ]
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_unigram_baseline_joins_rare_word_counts(spark, finely_sharded):
    reference = ReferenceKatzModel(TRAINING_TEXTS, 1)
    counts = reference.followers[()]
    text = prose(-1, 500, 900)
    token_freqs = [counts[word] for (word,) in reference.grams(text)]
    expected_score = sum(
        math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
        for count in token_freqs
    )
    actual = finely_sharded.vocabulary.additive_scores(
        create_documents_df(spark, [(7, text)])
    ).collect()
    assert actual == [
        (7, 501, np.count_nonzero(token_freqs), pytest.approx(expected_score))
    ]


def test_corpus_scores_match_reference(spark, tiny_dir):
    texts = dict(run_corpus_sql(tiny_dir, "SELECT doc_id, text FROM documents"))
    held_out = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    baseline = run_corpus_sql(
        tiny_dir, queries_sql.UNIGRAM_BASELINE_SCORES, {"held_out": held_out}
    )
    expected = [
        (doc_id, doc_id in held_out, *rest, reference.score(texts[doc_id]))
        for doc_id, *rest in sorted(baseline)
    ]
    np.testing.assert_allclose(
        sorted(queries.language_model_scores(spark, tiny_dir).collect()),
        expected,
        rtol=1e-8,
    )
