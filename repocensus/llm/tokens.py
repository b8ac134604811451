"""Batch encoding of texts to token ids using a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from repocensus.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_FRAGMENTS_PER_CALL = 2048
_FRAGMENT_CACHE_SIZE = 300_000


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate the tokenizer definition at ``path``, or the default one in ``TOKENIZER_DIR``.

    The file is only needed on the machine that submits the job.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not is_standard_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError(
            "The tokenizer must be a byte-level one that neither normalises text nor adds a space."
        )
    return definition


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into word-like fragments, only at guaranteed token boundaries of a byte-level tokenizer."""
    data, offsets = arrays.text_bytes(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = data - ord("!") < 94
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    # Attach a space to the following word, unless that word belongs to the next text.
    is_letter[offsets[offsets < len(data)]] = False
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    return arrays.to_string_array(data, fragment_offsets), np.searchsorted(
        fragment_offsets, offsets
    )


class CachingEncoder:
    """Encoder that caches common words to produce the same ids as the tokenizer several times faster."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known = pa.array([], pa.string())
        self._known_ids = self._encode_each(self._known)

    def _encode_each(self, fragments: pa.Array) -> pa.ListArray:
        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = (
                fragments.slice(start, _FRAGMENTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        byte_offsets = arrays.sizes_to_offsets(pc.binary_length(fragments).to_numpy())
        return arrays.to_list_array(
            ids,
            np.searchsorted(
                arrays.sizes_to_offsets(self._token_bytes[ids]), byte_offsets
            ),
        )

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        cache_indices = (
            pc.index_in(fragments, self._known).fill_null(-1).to_numpy().copy()
        )
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_each(cache_misses)])
        if len(self._known) < _FRAGMENT_CACHE_SIZE:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def encode(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text offsets for each slice of texts, without adding special tokens."""
        pretokenized = [_pretokenize(texts) for texts in slices]
        dict_encoded = pa.chunked_array(
            [fragments for fragments, _ in pretokenized], pa.string()
        ).dictionary_encode()
        ids_by_fragment = self._look_up(
            dict_encoded.chunk(0).dictionary
            if len(dict_encoded)
            else pa.array([], pa.string())
        )
        codes = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        for fragments, offsets in pretokenized:
            ids, id_offsets = arrays.from_list_array(
                ids_by_fragment.take(codes[: len(fragments)])
            )
            yield ids, id_offsets[offsets]
            codes = codes[len(fragments) :]
