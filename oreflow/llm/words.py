"""Vectorised word splitting for batches of texts, without creating a Python object per word.

Nested lists use Arrow's flat layout: the items of list ``i`` lie between ``offsets[i]`` and ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-worker cache capacity (about 100 MB). Words over the length limit rarely recur, so they are not cached.
CACHED_WORDS = 600_000
MAX_CACHED_WORD_CHARS = 40


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each item's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying the bytes. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_texts(
    texts: pa.StringArray, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into segments and return the segments with their per-text offsets.

    Given n bytes, ``find_boundaries`` returns a mask indicating which of the n - 1 gaps are split points.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


class CachedWordFunction:
    """Caches the per-word results of a ``function`` that processes a list of words.

    When the cache is full, the newest half is evicted, since frequent words tend to be inserted first. Cache hits
    therefore need no bookkeeping.
    """

    def __init__(
        self, function: Callable[[list[str]], Iterable[Any]], result_type: pa.DataType
    ) -> None:
        self._function = function
        self._result_type = result_type
        self._cache: dict[str, Any] = {}

    def __call__(self, words: pa.StringArray) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(
            list(map(self._cache.get, distinct_words)), self._result_type
        )
        if results.null_count:
            cache_misses = distinct_words[
                results.is_null().to_numpy(zero_copy_only=False)
            ].tolist()
            computed = list(self._function(cache_misses))
            self._remember(cache_misses, computed)
            results = pc.replace_with_mask(
                results, results.is_null(), pa.array(computed, self._result_type)
            )
        return results.take(encoded.indices)

    def _remember(self, words: list[str], results: list[Any]) -> None:
        self._cache.update(
            entry
            for entry in zip(words, results, strict=True)
            if len(entry[0]) <= MAX_CACHED_WORD_CHARS
        )
        if len(self._cache) > CACHED_WORDS:
            for _ in range(len(self._cache) - CACHED_WORDS // 2):
                self._cache.popitem()


class Words:
    """Whitespace-delimited words from a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.StringArray) -> None:
        data, text_offsets = to_byte_buffer(pc.binary_join_element_wise(texts, "", " "))
        in_word = ~is_blank(data)
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        self.offsets = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.offsets)

        # Store the words contiguously, each followed by a single space, so that any n-gram is a slice of the buffer.
        self._byte_offsets = lengths_to_offsets(ends - starts + 1)
        in_word[ends] = True
        buffer = data[in_word]
        buffer[self._byte_offsets[1:] - 1] = ord(" ")
        self._spaced = buffer.tobytes()

    def __len__(self) -> int:
        return int(self.offsets[-1])

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - self.offsets[self.owners]

    def starts_run(self, length: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram of ``length`` words can start and fit within its text."""
        return np.arange(length, len(self) + length) <= self.offsets[1:][self.owners]

    def byte_lengths(self) -> np.ndarray:
        return np.diff(self._byte_offsets) - 1

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based integer codes."""
        return (
            from_byte_buffer(self._spaced, self._byte_offsets, pa.binary())
            .dictionary_encode()
            .indices.to_numpy()
        )

    def phrases(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the n-grams of ``length`` words starting at ``start_indices``, as space-separated UTF-8 bytes."""
        starts = self._byte_offsets[start_indices]
        ends = self._byte_offsets[start_indices + length] - 1
        buffer = self._spaced
        return (
            buffer[start:end]
            for start, end in zip(memoryview(starts), memoryview(ends))
        )
