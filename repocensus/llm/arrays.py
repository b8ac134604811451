"""NumPy and Arrow helpers for processing record batches within a task.

A ragged array is stored as flat values plus offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
# Odd multipliers with good bit mixing, from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row in each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each to limit memory use. Rows are never split."""
    for batch in batches:
        if len(batch):
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, dtype=np.int64
            )
            for start, end in pairwise(
                [
                    *np.flatnonzero(mark_run_starts(end_offsets // target_bytes)),
                    len(batch),
                ]
            ):
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes (zero-copy) and offsets of a string array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``text_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``bounds`` holds each text's offsets."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def digests(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape (2, vocabulary size)."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), np.uint64)
            .reshape(-1, 2)
            .T
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.indices.to_numpy()[is_word], offsets, encoded.dictionary
    )


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(32))) * _SCRAMBLE
    return values ^ (values >> np.uint64(29))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return hash_int64(left * _GOLDEN + right)


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable = hash_pairs
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two smaller windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def batch_by_weight(
    items: Iterable, weight_fn: Callable, target_weight: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as it reaches ``target_weight``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch_weight:
        yield batch


def coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive column batches into non-empty batches of about ``target_rows`` rows."""
    for group in batch_by_weight(batches, lambda columns: len(columns[0]), target_rows):
        yield [np.concatenate(column) for column in zip(*group)]
