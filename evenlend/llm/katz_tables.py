"""Storage layout and probability estimation for one n-gram order of a Katz model.

Each order's table is sharded by context, so a shard can normalize its contexts locally. A *hot* context is too
frequent for one shard and is partitioned across all shards by its next word. There are few hot contexts and hot
n-grams, so they are sent to every task in ``OrderMetadata``. N-grams are columns of word codes, earliest word first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from evenlend.llm.key_index import KeyIndex
from evenlend.llm.parcels import assign_partitions, deserialize_blocks, serialize_block
from evenlend.llm.ragged import run_offsets
from evenlend.llm.words import context_keys, extend_ngram_keys, ngram_keys

Ngrams = Sequence[np.ndarray]

SHARD_SCHEMA = "address long, grams binary, contexts binary"
NEW_SHARD_SCHEMA = f"{SHARD_SCHEMA}, hot_grams binary"

# Logarithms are stored as fixed-point multiples of this unit, so sums don't depend on summation order.
LOG_UNIT = 2.0**-30


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return Katz's discount ratio for each count from 0 to k + 1, given the number of n-grams with each count.

    Counts above k are considered reliable and are not discounted. Discounting is also skipped if the estimated ratio
    is outside (0, 1), which happens on very small corpora.
    """
    counts = np.arange(len(counts_of_counts))
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = counts[-1] * counts_of_counts[-1] / counts_of_counts[1]
        ratios = (
            counts[1:] * counts_of_counts[1:] / (counts[:-1] * counts_of_counts[:-1])
            - correction
        ) / (1 - correction)
    return np.append(np.where((ratios > 0) & (ratios < 1), ratios, 1.0), 1.0)


def compute_backoff_parameters(
    context_counts: np.ndarray, reserved_counts: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the denominator and log backoff weight that normalize each context's probabilities to 1.

    The arguments are sums over the words seen after the context: their counts, the amount removed by discounting, and
    their lower-order probabilities. If nothing was discounted, the denominator is incremented to reserve probability
    mass for unseen words.
    """
    totals = context_counts.astype(np.int64) + (reserved_counts == 0)
    return totals, to_log_units(
        np.where(reserved_counts == 0, 1, reserved_counts) / totals / (1 - lower_mass)
    )


def to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / LOG_UNIT).astype(np.int64)


def merge_ngram_counts(
    grams: Ngrams, counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the columns of the distinct n-grams, sorted for compression, followed by their summed counts.

    Most n-grams pack losslessly into their sort key, so a single integer sort both counts and clusters them. N-grams
    with a wider word code are grouped by hash instead.
    """
    is_wide = reduce(
        np.logical_or, (column >= 2 ** _key_bits(len(grams)) for column in grams)
    )
    parts = (
        merge(
            [column[rows] for column in grams],
            None if counts is None else counts[rows].view(np.int64),
        )
        for merge, rows in (
            (_merge_by_sort, ~is_wide),
            (_merge_by_hash, np.flatnonzero(is_wide)),
        )
    )
    return [np.concatenate(column_parts) for column_parts in zip(*parts)]


def _merge_by_sort(grams: Ngrams, counts: np.ndarray | None) -> list[np.ndarray]:
    keys = _sort_keys(grams)
    sorted_keys = np.sort(keys)
    offsets = run_offsets(sorted_keys)
    unique_keys = sorted_keys.take(offsets[:-1])
    sums = np.diff(offsets)
    if counts is not None:
        repeated_idx = np.flatnonzero(counts != 1)
        np.add.at(
            sums,
            np.searchsorted(unique_keys, keys.take(repeated_idx)),
            counts.take(repeated_idx) - 1,
        )
    bits = _key_bits(len(grams))
    last_word, *context = (
        unique_keys >> bits * position & 2**bits - 1 for position in range(len(grams))
    )
    return [*context, last_word, sums]


def _merge_by_hash(grams: Ngrams, counts: np.ndarray | None) -> list[np.ndarray]:
    group_idx, unique_keys = pd.factorize(ngram_keys(grams))
    rows = np.empty(len(unique_keys), np.int64)
    rows[group_idx] = np.arange(len(group_idx))
    return sort_for_compression(
        [column[rows] for column in grams],
        np.bincount(group_idx, counts).astype(np.int64),
    )


def sort_for_compression(grams: Ngrams, *value_columns: np.ndarray) -> list[np.ndarray]:
    """Sort records by the last context word, then the other words. The order is approximate, for compression only."""
    # Each shuffle block is already sorted, so the stable sort only has to merge the runs.
    sort_idx = np.argsort(_sort_keys(grams), kind="stable")
    return [column.take(sort_idx) for column in (*grams, *value_columns)]


def _sort_keys(grams: Ngrams) -> np.ndarray:
    bits = _key_bits(len(grams))
    keys = np.zeros(len(grams[0]), np.uint64)
    for column in [*grams[-2::-1], grams[-1]]:
        keys <<= bits
        keys |= np.minimum(column, 2**bits - 1)
    return keys


def _key_bits(order: int) -> int:
    return 64 // order


def factorize_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``pd.factorize``, but optimized for runs of equal keys: only the first key of each run is looked up."""
    offsets = run_offsets(keys)
    group_idx, unique_keys = pd.factorize(keys.take(offsets[:-1]))
    return np.repeat(group_idx, np.diff(offsets)), unique_keys


class LookupTable(NamedTuple):
    """Maps each key to two integers: an n-gram's count and denominator, or a context's denominator and log weight."""

    lookup: KeyIndex
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, *columns: np.ndarray) -> LookupTable:
        """Build a table from keys and value columns (zeros by default). A trailing zero pair handles missing keys."""
        values = np.zeros((2, len(keys) + 1), np.int64)
        for row, column in zip(values, columns):
            row[:-1] = column
        return cls(KeyIndex(keys), values)

    @classmethod
    def from_document(cls, document: Mapping[str, list]) -> LookupTable:
        return cls.of(np.array(document["keys"], np.uint64), *document["values"])

    @property
    def keys(self) -> np.ndarray:
        return self.lookup.keys

    def to_document(self) -> dict[str, list]:
        return {"keys": self.keys.tolist(), "values": self.values[:, :-1].tolist()}

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.lookup.places(keys) >= 0

    def find(self, keys: np.ndarray, fallback: LookupTable | None = None) -> np.ndarray:
        indices = self.lookup.places(keys)
        values = self.values.take(indices, axis=1)
        if fallback is not None:
            missing_idx = np.flatnonzero(indices < 0)
            fallback_idx = missing_idx[fallback.has(keys.take(missing_idx))]
            values[:, fallback_idx] = fallback.find(keys[fallback_idx])
        return values


class OrderMetadata(NamedTuple):
    """Metadata for one n-gram order, shared with every task."""

    order: int
    n_shards: int
    discounts: np.ndarray
    hot_contexts: LookupTable
    hot_grams: LookupTable

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> OrderMetadata:
        hot_tables = (
            LookupTable.from_document(document[name])
            for name in ("hot_contexts", "hot_grams")
        )
        return cls(
            document["order"],
            document["n_shards"],
            np.array(document["discounts"]),
            *hot_tables,
        )

    def to_document(self) -> dict[str, Any]:
        return self._asdict() | {
            "discounts": self.discounts.tolist(),
            "hot_contexts": self.hot_contexts.to_document(),
            "hot_grams": self.hot_grams.to_document(),
        }

    def kept_share(self, counts: np.ndarray) -> np.ndarray:
        return self.discounts.take(counts.view(np.int64), mode="clip")

    def probabilities(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return self.kept_share(counts) * counts / totals

    def shards_of(
        self, grams: Ngrams, spread_by: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each n-gram's shard id. Any shard can serve a hot n-gram, so those are salted with ``spread_by``."""
        keys = context_keys(grams)
        hot_context_idx = np.flatnonzero(self.hot_contexts.has(keys))
        keys[hot_context_idx] = extend_ngram_keys(
            keys[hot_context_idx], grams[-1][hot_context_idx]
        )
        if spread_by is not None:
            hot_gram_idx = hot_context_idx[self.hot_grams.has(keys[hot_context_idx])]
            keys[hot_gram_idx] = extend_ngram_keys(
                keys[hot_gram_idx], spread_by[hot_gram_idx]
            )
        return assign_partitions(keys, self.n_shards)


def build_normalised_shard(
    metadata: OrderMetadata, lower: OrderMetadata, hot_threshold: int, blocks: pa.Table
) -> pa.Table:
    """Build a ``NEW_SHARD_SCHEMA`` row from a shard's n-gram counts and their suffixes' counts and denominators."""
    *grams, counts, lower_counts, lower_totals = deserialize_blocks(
        blocks["parcel"], metadata.order + 3
    )
    *grams, counts, lower_mass = sort_for_compression(
        grams, counts, lower.probabilities(lower_counts, lower_totals)
    )
    context_idx, contexts = factorize_runs(context_keys(grams))
    reserved_counts = counts * (1 - metadata.kept_share(counts))
    totals, weights = compute_backoff_parameters(
        *(
            np.bincount(context_idx, values)
            for values in (counts, reserved_counts, lower_mass)
        )
    )
    is_hot_context = metadata.hot_contexts.has(contexts)
    totals[is_hot_context], weights[is_hot_context] = metadata.hot_contexts.find(
        contexts[is_hot_context]
    )

    hot_idx = np.flatnonzero(counts > hot_threshold)
    hot_grams = serialize_block(
        [
            ngram_keys([column[hot_idx] for column in grams]),
            counts[hot_idx],
            totals[context_idx[hot_idx]],
        ]
    )
    return pa.table(
        {
            "address": blocks["address"][:1],
            "grams": [serialize_block([*grams, counts])],
            "contexts": [serialize_block([totals, weights])],
            "hot_grams": pa.array([hot_grams if len(hot_idx) else None], pa.binary()),
        }
    )


def read_shard(order: int, shard: pa.Table) -> tuple[LookupTable, LookupTable]:
    """Deserialize zero or one ``SHARD_SCHEMA`` rows into n-gram and context lookup tables.

    Contexts are stored in order of first occurrence.
    """
    *grams, counts = deserialize_blocks(shard["grams"], order + 1)
    totals, weights = deserialize_blocks(shard["contexts"], 2)
    keys = context_keys(grams)
    context_idx, contexts = factorize_runs(keys)
    return LookupTable.of(
        extend_ngram_keys(keys, grams[-1]), counts, totals[context_idx]
    ), LookupTable.of(contexts, totals, weights)
