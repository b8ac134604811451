"""Word shingling, b-bit MinHash signatures, and bucket keys for finding all signatures within a Hamming distance."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repocensus.llm import arrays


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _build_shingle_sets(
    words: arrays.TokenizedTexts, values: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    word_counts = np.diff(words.bounds)
    # Zero-pad texts shorter than the shingle width so that each yields a single shingle.
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(values, np.repeat(words.bounds[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = arrays.concat_ranges(
        arrays.sizes_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    shingles = arrays.reduce_windows(padded, width, combine)[starts]
    offsets = arrays.sizes_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = arrays.mark_run_starts(shingles, arrays.offsets_to_row_indices(offsets))
    return shingles[is_first], arrays.sizes_to_offsets(is_first)[offsets]


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes, with row offsets."""
    words = arrays.split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(
        words, words.digests()[0][words.codes], width, arrays.hash_pairs
    )


def numbered_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hashed_shingles``, but return collision-free integer codes that are only comparable within ``texts``."""
    words = arrays.split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(
        words, words.codes.astype(np.int64) + 1, width, _encode_pairs
    )


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing for signatures of ``chunks * chunk_size`` symbols, each the lowest ``bits`` of a MinHash.

    If two signatures differ in more than ``errors`` symbols of every chunk, their Hamming distance exceeds
    ``radius``. Any pair within the radius therefore has a chunk that matches once some ``errors`` symbols are
    masked, so one key per chunk and mask finds all such pairs (Norouzi et al., "Fast Search in Hamming Space with
    Multi-Index Hashing", 2012).

    The default radius is 55 of 168 symbols. Sets with a Jaccard similarity of exactly 0.8 differ in 33 symbols on
    average, with a false negative rate of 3 in 100,000. At 0.85, the rate is below 1 in 100 million.
    """

    chunks: int = 28
    chunk_size: int = 6
    errors: int = 1
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.bits <= 8
            and 0 <= self.errors < self.chunk_size <= 7
            and 1 <= self.chunks
        ):
            raise ValueError(
                "Symbols have 1 to 8 bits, and chunks at most 7 symbols and fewer errors than symbols."
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def blanks(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.chunk_size), self.errors))

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature row per set of hashed shingles. Empty sets get an all-zero signature."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.length), dtype=np.uint32
        )
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.length, len(starts)), np.uint64)
        for symbol, (multiplier, increment) in enumerate(
            zip(multipliers | 1, increments)
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            min_hashes[symbol] = np.minimum.reduceat(permuted, starts)
        signatures = np.zeros((len(is_nonempty), self.length), np.uint8)
        signatures[is_nonempty] = arrays.hash_int64(min_hashes).T % np.uint64(
            1 << self.bits
        )
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per signature. Signatures within the radius share at least one key."""
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_size] = signatures.reshape(
            -1, self.chunks, self.chunk_size
        )
        masks = ~np.array(
            [sum(0xFF << 8 * pos for pos in positions) for positions in self.blanks],
            np.uint64,
        )
        masked = (padded.view("<u8") & masks).reshape(
            len(signatures), self.chunks * len(masks)
        )
        return arrays.hash_pairs(
            np.arange(masked.shape[1], dtype=np.uint64), masked
        ).view(np.int64)

    def read(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Deserialize signatures from a binary column."""
        return np.frombuffer(
            b"".join(column.to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(-1, self.length)

    def is_near(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        mismatches = signatures.take(candidates, axis=0) != signatures[row]
        return (
            mismatches.view(np.uint8).sum(axis=1, dtype=np.min_scalar_type(self.length))
            <= self.radius
        )
