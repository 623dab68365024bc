"""A per-word cache. Tokenization is context-independent, so a worker only needs to tokenize each distinct word once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenlend.llm.ragged import Ragged

MAX_CACHE_BYTES = 64 * 2**20


class WordCache:
    """Caches one result per word. The cache resets when full, which causes recomputation but does not affect results."""

    def __init__(
        self, result_type: pa.DataType, max_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._known = pa.schema(
            {"word": pa.binary(), "result": result_type}
        ).empty_table()
        self._max_bytes = max_bytes

    def map(
        self,
        texts: Ragged,
        is_start: np.ndarray,
        compute: Callable[[pa.BinaryArray], pa.Array],
    ) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each ``is_start`` byte. Return the per-word results and each text's offset into them."""
        is_boundary = np.append(is_start, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, boundaries).to_bytes().dictionary_encode()
        return self._results(words.dictionary, compute).take(
            words.indices
        ), np.searchsorted(boundaries, texts.offsets)

    def _results(
        self, words: pa.BinaryArray, compute: Callable[[pa.BinaryArray], pa.Array]
    ) -> pa.Array:
        hit_indices = pc.index_in(self._known["word"], value_set=words)
        cached = self._known["result"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        computed = compute(new_words)

        source_indices = np.empty(len(words), np.int64)
        source_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(words)
        )
        results = pa.concat_arrays([*cached.chunks, computed]).take(source_indices)
        if self._known.nbytes > self._max_bytes:
            self._known = pa.table([words, results], schema=self._known.schema)
        elif len(miss_indices):
            self._known = pa.concat_tables(
                [
                    self._known,
                    pa.table([new_words, computed], schema=self._known.schema),
                ]
            )
        return results
