"""Count the tokens a unigram tokenizer would produce without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, and the Viterbi algorithm tracks the best score and
its token count at each position. No backpointers or token ids are stored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from evenlend.llm.ragged import Ragged
from evenlend.llm.tasks import WorkerSingleton, map_texts
from evenlend.llm.word_cache import WordCache
from evenlend.runtime import spread

# The space marker used in pieces, and the penalty subtracted from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# (index of the last matched character, (length, score, token count))
Match = tuple[int, tuple[int, float, int]]


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per byte; otherwise, consecutive unknown
    characters count as one token. ``normalizer`` is a serialized SentencePiece model used to normalize the text.
    If it is not set, normalization only adds a leading space.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the pieces, scores and normalization rules from a ``.model`` file.

        For a unigram model, token counts match the tokenizer's. A BPE model stores merge ranks as scores, so its
        counts are those of a unigram tokenizer using these scores, not those of the BPE merges.
        """
        proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        ids = range(len(model))
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), proto)


class PieceCounter:
    """Count the tokens in the highest-scoring segmentation of each text.

    Scores are accumulated in double precision within a word. Ties at a position are broken by the longest last piece,
    as in SentencePiece and the Unigram model of ``tokenizers``.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._model = (
            SentencePieceProcessor(model_proto=vocabulary.normalizer)
            if vocabulary.normalizer
            else None
        )
        spans_words = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search
        self._words_stand_alone = SPACE_MARK in self._alphabet and not any(
            map(spans_words, vocabulary.scores)
        )
        self._cache = WordCache(pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = Ragged.of_bytes(
            pa.array(map(self._normalized, texts.to_pylist()), pa.string())
        )
        counts, text_offsets = self._cache.map(
            normalized, self._word_starts(normalized.values), self._count_words
        )
        counts_by_text = Ragged(counts.to_numpy(), text_offsets)
        return counts_by_text.sums(counts_by_text.values)

    def _normalized(self, text: str) -> str:
        if self._model is not None:
            return self._model.normalize(text)
        return f" {text}".replace(" ", SPACE_MARK) if text else ""

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of where each run of space markers starts, or all False if tokens can span words."""
        is_start = np.zeros(len(data), bool)
        if self._words_stand_alone:
            first, second, third = SPACE_MARK.encode()
            is_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_start[3:] &= ~is_start[:-3]
        return is_start

    def _count_words(self, words: pa.BinaryArray) -> pa.Array:
        return pa.array(
            [self._viterbi(word) for word in words.cast(pa.string()).to_pylist()],
            pa.int64(),
        )

    def _matches(self, word: str) -> Iterable[Match]:
        """Return all matches ordered by end position, then longest first.

        A token count of 0 marks an unknown character that can be merged with adjacent unknown characters.
        """
        piece_matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return piece_matches
        unknown_matches = (
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else 0,
                ),
            )
            for end, char in enumerate(word)
            if char not in self._alphabet
        )
        return sorted(chain(piece_matches, unknown_matches), key=itemgetter(0))

    def _viterbi(self, word: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * len(best_scores)
        last_match_counts = [1] * len(best_scores)
        for last_index, (length, score, n_tokens) in self._matches(word):
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end], last_match_counts[end] = path_score, n_tokens
                counts[end] = counts[start] + (n_tokens or last_match_counts[start])
        return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, even for null or duplicate ids. Empty or null text has 0 tokens."""
    counter = WorkerSingleton(docs.sparkSession, PieceCounter, vocabulary)
    rows = spread(docs.select("doc_id", "text"))
    return map_texts(
        rows,
        ["doc_id"],
        "text",
        lambda texts: [counter.get().count(texts)],
        "n_tokens long",
    )
