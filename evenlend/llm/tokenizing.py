"""Encode text as token ids using a ``tokenizers`` JSON file.

DataFrames store each id sequence as a binary value of little-endian unsigned 32-bit integers. Read it with
``np.frombuffer(ids, ID_DTYPE)``.
"""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from evenlend.llm.ragged import Ragged, lengths_to_offsets
from evenlend.llm.tasks import WorkerSingleton
from evenlend.llm.word_cache import WordCache

ID_DTYPE = "<u4"

# Vocabulary files that the built-in jobs expect in the tokenizer directory.
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Batch size for tokenizing uncached words, since the per-call overhead costs as much as tokenizing one word.
WORDS_PER_CALL = 100

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir, name))


class TextEncoder:
    """Produce the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE never merges a visible character with the whitespace after it. For these tokenizers, texts
    are split at those boundaries and only uncached words are tokenized. Other tokenizers process whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = (
            WordCache(pa.binary())
            if _is_plain_byte_level(json.loads(tokenizer_json))
            else None
        )

    @classmethod
    def on_workers(cls, spark: SparkSession, path: str) -> WorkerSingleton[TextEncoder]:
        """Create a per-worker encoder. The file is read on the driver and broadcast, so executors need no copy."""
        return WorkerSingleton(spark, cls, Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> Ragged:
        if self._cache is None:
            return self._encode_whole(texts)
        data = Ragged.of_bytes(texts)
        ids, text_offsets = self._cache.map(
            data, _word_starts(data.values), self._encode_words
        )
        ids_by_word = Ragged.of_bytes(ids, ID_DTYPE)
        return Ragged(ids_by_word.values, ids_by_word.offsets[text_offsets])

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), ID_DTYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, word_offsets = Ragged.of_bytes(words)
        can_concat = np.append(_word_starts(data), False)[word_offsets]
        can_concat[::WORDS_PER_CALL] = False
        ids = self._encode_whole(
            Ragged(data, word_offsets[~can_concat]).to_bytes()
        ).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        ).to_bytes()


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a character guaranteed not to be whitespace."""
    is_start = np.zeros(len(data), bool)
    is_start[1:] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    for byte in _UNICODE_SPACE_BYTES:
        is_start[2:] &= data[:-2] != byte
    return is_start


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
