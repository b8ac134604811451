"""Generate chat training examples by perspective rotation.

A multi-party conversation produces one example per participant: that speaker becomes the assistant, the others
become named users, and only the assistant's messages contribute to the loss. Rotation and rendering use DataFrame
functions.

Conversations can be arbitrarily long, so each is rendered in parts with a bounded number of turns. Concatenating the
parts in order gives the full conversation. A typical conversation's turns are shuffled once, before being replicated
for each participant.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from repocensus.llm import arrays
from repocensus.llm.tokens import CachingEncoder, read_tokenizer
from repocensus.operators.ordering import with_sequence_position, partition_by_range
from repocensus.operators.skew import broadcast_if_small
from repocensus.workers import map_batches
from repocensus.workspace import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape each template marker in the text by inserting a space, to prevent turn injection."""
        escapes = (
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        )
        has_marker = text.contains(self.opening) | text.contains(self.closing)
        return when(has_marker, regexp_replace(text, "|".join(escapes), " ")).otherwise(
            text
        )

    def segments(self, turn: Column, assistant: Column) -> Column:
        """Render a turn from the perspective of ``assistant`` as ``text`` segments, each with a ``trained`` flag."""
        is_assistant = turn.speaker == assistant
        named_user = concat(
            lit("user name="), self.defuse(regexp_replace(turn.speaker, r"(?U)\s", " "))
        )
        role = (
            when(is_assistant, "assistant")
            .when(turn.speaker == SYSTEM, SYSTEM)
            .otherwise(named_user)
        )
        segments = [
            (concat(lit(self.opening), role, lit("\n")), lit(False)),
            (concat(self.defuse(turn.text), lit(self.closing)), is_assistant),
            (lit("\n"), lit(False)),
        ]
        return array(
            *(
                struct(text.alias("text"), trained.alias("trained"))
                for text, trained in segments
            )
        )


def _split_conversations(conversations: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with its sorted ``turns`` and the conversation's ``speakers``."""
    turns = conversations.filter("conv_id is not null").selectExpr(
        "bigint(conv_id) as conv_id",
        "turn is null as is_unnumbered",
        "bigint(turn) as turn",
        f"coalesce(nullif(trim(role), ''), '{UNKNOWN_SPEAKER}') as speaker",
        "coalesce(text, '') as text",
    )
    sort_cols = turns.columns[1:]
    long_convs = broadcast_if_small(
        materialize(turns.groupBy("conv_id").count().filter(col("count") > max_turns))
    )
    short_df = (
        turns.join(long_convs, "conv_id", "left")
        .filter("count is null")
        .select(*turns.columns, lit(0).alias("part"))
    )

    partitioned = partition_by_range(
        turns.join(long_convs, "conv_id", "left_semi").distinct(), "conv_id", *sort_cols
    )
    long_df = with_sequence_position(partitioned, ["conv_id"], sort_cols).selectExpr(
        *turns.columns, f"int(position div {max_turns})"
    )
    speakers = partitioned.groupBy("conv_id").agg(
        collect_set("speaker").alias("speakers")
    )

    sorted_turns = array_distinct(sort_array(collect_list(struct(*sort_cols)))).alias(
        "turns"
    )
    parts = short_df.union(long_df).groupBy("conv_id", "part").agg(sorted_turns)
    parts = parts.join(broadcast_if_small(materialize(speakers)), "conv_id", "left")
    return parts.withColumn(
        "speakers", expr("coalesce(speakers, array_distinct(turns.speaker))")
    )


def rotate_perspectives(
    conversations: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` once for each participant.

    Every ``role`` except ``system`` is a participant. Returns ``conv_id``, ``assistant``, the zero-based ``part``,
    ``n_turns``, the rendered ``text`` and ``mask``. The mask holds the ``start`` and ``stop`` offsets, in code points,
    of each assistant message including its closing marker.

    Null text is treated as empty, and long text is not truncated. A null or blank role becomes ``unknown``. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are dropped. A conversation with only
    system turns has no participants and produces no rows.
    """
    if max_turns < 1:
        raise ValueError(f"A part must hold at least one turn: {max_turns}")
    rotated = _split_conversations(conversations, max_turns).withColumn(
        "assistant", explode(array_remove("speakers", SYSTEM))
    )
    segments = flatten(
        transform("turns", lambda turn: template.segments(turn, col("assistant")))
    )
    mask_sql = """
        aggregate(transform(segments, segment -> struct(length(segment.text) as size, segment.trained as trained)),
                  struct(0 as at, cast(array() as array<struct<start: int, stop: int>>) as spans),
                  (seen, next) -> struct(
                      seen.at + next.size as at,
                      if(next.trained, array_append(seen.spans, struct(seen.at as start, seen.at + next.size as stop)),
                         seen.spans) as spans),
                  seen -> seen.spans)"""
    return rotated.withColumn("segments", segments).selectExpr(
        "conv_id",
        "assistant",
        "part",
        "size(turns) as n_turns",
        "concat_ws('', segments.text) as text",
        f"{mask_sql} as mask",
    )


def _split_at_mask_boundaries(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at mask boundaries and return the segments, their row offsets and a per-segment loss mask."""
    data, offsets = arrays.text_bytes(batch["text"])
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    row_starts = np.repeat(
        np.searchsorted(char_starts, offsets[:-1]),
        batch["mask"].value_lengths().to_numpy(),
    )
    starts, stops = (
        char_starts[row_starts + field.to_numpy()]
        for field in batch["mask"].flatten().flatten()
    )
    boundaries = np.unique(np.concatenate([offsets, starts, stops]))
    return (
        arrays.to_string_array(data, boundaries),
        np.searchsorted(boundaries, offsets),
        np.isin(boundaries[:-1], starts),
    )


def with_token_masks(
    rendered: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``input_ids`` and ``loss_mask`` columns to rendered rows. Tokens never cross a mask boundary."""
    tokenizer_definition = read_tokenizer(tokenizer_path)
    rendered = rendered.drop("input_ids", "loss_mask")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_definition)
        for batch in batches:
            segmented = [
                (rows, *_split_at_mask_boundaries(rows))
                for rows in arrays.slice_text_batches([batch])
            ]
            encoded = encoder.encode([segments for _, segments, _, _ in segmented])
            for (rows, _, row_offsets, is_trained), (ids, id_offsets) in zip(
                segmented, encoded
            ):
                loss_mask = arrays.to_list_array(
                    np.repeat(is_trained, np.diff(id_offsets)), id_offsets[row_offsets]
                )
                rows = rows.append_column(
                    "input_ids", arrays.to_list_array(ids, id_offsets[row_offsets])
                )
                yield rows.append_column("loss_mask", loss_mask)

    input_ddl = rendered.schema.toNullable().toDDL()
    return map_batches(
        rendered,
        tokenize_batches,
        f"{input_ddl}, input_ids array<int>, loss_mask array<boolean>",
    )
