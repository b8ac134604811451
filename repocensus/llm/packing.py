"""Pack tokenized documents into as few fixed-length sequences as possible, without unnecessary splits.

Pieces of the same length are interchangeable, so a single packing plan for the corpus is built from the length
histogram, which has at most ``capacity`` rows (see ``packing_plan``). Spark then numbers the pieces of each length
and joins them to their slots in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from repocensus.llm import arrays
from repocensus.llm.corpus import select_texts
from repocensus.llm.packing_plan import Pattern, plan_sequences
from repocensus.llm.tokens import CachingEncoder, read_tokenizer
from repocensus.operators.ordering import with_sequence_position, partition_by_range
from repocensus.workers import map_batches
from repocensus.workspace import materialize

_SLOT_TYPE = pa.struct(
    dict.fromkeys(
        ["length", "first", "stop", "each", "first_sequence", "first_offset"],
        pa.int64(),
    )
)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if ``keep_ids`` is set, ``ids``.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def split_into_pieces(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        token_ids, doc_lengths = (
            np.insert(token_ids, offsets[1:], end_id).astype("<i4", copy=False),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = arrays.offsets_to_row_indices(arrays.sizes_to_offsets(piece_counts))
        piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(stop - capacity, 0)
        piece_offsets = arrays.sizes_to_offsets(stop - start)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids_crc32": [
                zlib.crc32(token_ids[left:right])
                for left, right in pairwise(piece_offsets)
            ],
        }
        return pa.record_batch(
            columns
            | (
                {"ids": arrays.to_list_array(token_ids, piece_offsets)}
                if keep_ids
                else {}
            )
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_definition)
        for batch in batches:
            slices = list(arrays.slice_text_batches([batch]))
            for rows, encoded in zip(
                slices, encoder.encode([rows["text"] for rows in slices])
            ):
                yield split_into_pieces(rows["doc_id"], *encoded)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_batches(
        select_texts(docs),
        tokenize_batches,
        f"{schema}, ids array<int>" if keep_ids else schema,
    )


def _build_slots(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build slots mapping pieces ``first`` to ``stop`` of a length to consecutive sequences, ``each`` per sequence."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, sequence_count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + per_sequence * sequence_count,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += per_sequence * sequence_count
            offset += per_sequence * length
        sequence_id += sequence_count
    return pa.Table.from_struct_array(pa.array(slots, _SLOT_TYPE))


def _assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slots(plan_sequences(histogram, capacity))
    )
    sort_keys = ["draw", "doc_id", "piece", "ids_crc32"]
    shuffled = pieces.withColumn("draw", xxhash64("doc_id", "piece"))
    numbered = with_sequence_position(
        partition_by_range(shuffled, "length", *sort_keys), ["length"], sort_keys
    )
    # Safe to broadcast: each pattern exhausts a length, or leaves too few pieces to repeat, so the capacity
    # bounds the number of slots.
    assigned = numbered.join(broadcast(slots), "length").filter(
        "position >= first and position < stop"
    )
    return assigned.selectExpr(
        *pieces.columns,
        "first_sequence + (position - first) div each as sequence_id",
        "first_offset + (position - first) % each * length as offset",
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``), returning ``tokenize_into_pieces`` rows plus ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled contiguously. Only documents longer than ``capacity`` are split, and a
    null or empty text yields just ``end_id``. Duplicate rows are packed once per occurrence to support multi-epoch
    mixes. Pieces of equal length are ordered by a hash of their ids, so the result is independent of partitioning.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token: {capacity}")
    pieces = tokenize_into_pieces(
        docs, capacity, tokenizer_path=tokenizer_path, end_id=end_id, keep_ids=keep_ids
    )
    if not keep_ids:
        return _assign_to_sequences(materialize(pieces), capacity)
    # Drop the token ids during assignment and join them back afterwards so they are shuffled only once.
    pieces = materialize(pieces.withColumn("row", expr("uuid()")))
    return (
        _assign_to_sequences(pieces.drop("ids"), capacity)
        .join(pieces.select("row", "ids"), "row")
        .drop("row")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces, which must include ``ids``, into training rows.

    Returns ``sequence_id``, ``ids``, the pieces' ``offsets`` for masking, and their ``doc_ids``.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) as ids",
        "pieces.offset as offsets",
        "pieces.doc_id as doc_ids",
    )
