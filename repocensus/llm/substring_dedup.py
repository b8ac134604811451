"""Cross-document substring deduplication with a count-min sketch prefilter.

The first pass estimates the document frequency of each sliding window of words. A count-min sketch never
underestimates, so a window with a count of one is unique and can be skipped. The second pass groups the remaining
windows by a 128-bit fingerprint of their words and finds the earliest document containing each.

Two design choices make this scale. Each window is keyed in the sketch by its anchor, the minimum hash over its
half-length subwindows: identical windows have identical anchors, so there are no false negatives, while about a dozen
adjacent windows share an anchor and are counted together. The sketch width also grows with the corpus, so the sketch
is merged in shards and queried with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, size, sort_array, struct

from repocensus.llm import arrays, count_min, shards
from repocensus.llm.corpus import select_texts
from repocensus.workers import map_batches
from repocensus.workspace import materialize_observed

WINDOWS_PER_SHARD = 400_000
_OCCURRENCES_SCHEMA = "shard int, high array<long>, low array<long>, doc array<long>, start array<int>, copied array<boolean>"
_DUPLICATES_SCHEMA = "shard int, doc array<long>, start array<int>"
_SPANS_SCHEMA = "doc_id long, starts array<int>, stops array<int>"


def _compute_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's anchors as ``keys``. Windows ``bounds[i]`` to ``bounds[i + 1]`` share anchor ``i``."""
    half_window = (window + 1) // 2
    for batch in arrays.slice_text_batches(batches):
        words = arrays.split_words(batch["text"])
        half_window_hashes = arrays.reduce_windows(
            words.digests()[0][words.codes], half_window
        )
        anchors = arrays.reduce_windows(
            half_window_hashes, window - half_window + 1, np.minimum
        )
        counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
        window_bounds = arrays.sizes_to_offsets(counts)
        anchors = anchors[arrays.concat_ranges(words.bounds[:-1], counts)]
        doc = arrays.offsets_to_row_indices(window_bounds)
        run_starts = np.flatnonzero(arrays.mark_run_starts(anchors, doc))
        run_bounds = np.searchsorted(run_starts, window_bounds)
        bounds = np.insert(
            run_starts - window_bounds[doc[run_starts]], run_bounds[1:], counts
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "keys": arrays.to_list_array(
                    arrays.hash_int64(anchors[run_starts]).view(np.int64), run_bounds
                ),
                "bounds": arrays.to_list_array(
                    bounds, run_bounds + np.arange(len(run_bounds))
                ),
            }
        )


def find_candidate_windows(
    docs: DataFrame, window: int, *, counters_per_key: float = 8
) -> DataFrame:
    """Return the windows estimated to occur in multiple documents, as ``starts`` and ``stops`` per ``doc_id``."""
    runs = map_batches(
        docs,
        partial(_compute_anchor_runs, window=window),
        "doc_id long, keys array<long>, bounds array<int>",
    )
    runs, metrics = materialize_observed(runs, keys=F.sum(size("keys")))
    sketch = count_min.build_sketch(
        runs.select("keys"), width=int((metrics["keys"] or 0) * counters_per_key)
    )
    exploded = runs.select(
        "doc_id", expr("inline(arrays_zip(keys, bounds, slice(bounds, 2, size(keys))))")
    )
    repeated = count_min.filter_repeated_keys(
        exploded.toDF("doc_id", "key", "start", "stop").filter("key is not null"),
        sketch,
    )
    spans = repeated.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    return spans.selectExpr("doc_id", "spans.start as starts", "spans.stop as stops")


def _clip_spans(
    rows: pa.RecordBatch, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip spans to their row's limit and return the row index, start and stop of each non-empty span."""
    (starts, offsets), (stops, _) = arrays.from_list_array(
        rows["starts"]
    ), arrays.from_list_array(rows["stops"])
    row_idx = arrays.offsets_to_row_indices(offsets)
    stops = np.minimum(stops, limits[row_idx])
    return row_idx[starts < stops], starts[starts < stops], stops[starts < stops]


def _compute_fingerprints(rows: pa.RecordBatch, window: int) -> list[np.ndarray]:
    """Return the high and low fingerprint halves, document id and start position of each candidate window."""
    words = arrays.split_words(rows["text"])
    row_idx, starts, stops = _clip_spans(rows, np.diff(words.bounds) - window + 1)
    row_idx, start = np.repeat(row_idx, stops - starts), arrays.concat_ranges(
        starts, stops - starts
    )
    high, low = (
        arrays.reduce_windows(half[words.codes], window)[words.bounds[row_idx] + start]
        for half in words.digests()
    )
    return [
        high.view(np.int64),
        low.view(np.int64),
        rows["doc_id"].to_numpy()[row_idx],
        start.astype(np.int32),
    ]


def _mark_duplicates(high: np.ndarray, low: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Return a mask of each fingerprint's occurrences outside the earliest document containing it."""
    order = np.argsort(high)
    is_run_start = arrays.mark_run_starts(high[order], low[order])
    if is_run_start.sum() > arrays.mark_run_starts(high[order]).sum():
        order = np.lexsort([low, high])
        is_run_start = arrays.mark_run_starts(high[order], low[order])
    first_doc = np.empty_like(doc)
    first_doc[order] = np.minimum.reduceat(doc[order], np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    return doc > first_doc


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Shard candidate windows by fingerprint.

    Duplicates already detected within this task are sharded by document instead, with their fingerprints zeroed. This
    avoids skew from passages shared by many documents. Input order must be deterministic so that a task retried
    after an executor loss assigns every window to the same shard.
    """
    fingerprints = (
        _compute_fingerprints(batch, window)
        for batch in arrays.slice_text_batches(batches)
    )
    for high, low, doc, start in arrays.coalesce_batches(
        fingerprints, WINDOWS_PER_SHARD
    ):
        is_duplicate = _mark_duplicates(high, low, doc)
        shard = shards.of(np.where(is_duplicate, doc, high), shard_count)
        yield shards.pack(
            shard,
            high=high * ~is_duplicate,
            low=low * ~is_duplicate,
            doc=doc,
            start=start,
            copied=is_duplicate,
        )


def _find_shard_duplicates(rows: pa.Table, shard_count: int) -> pa.Table:
    high, low, doc, start, already_flagged = shards.unpack(
        rows, "high", "low", "doc", "start", "copied"
    )
    is_duplicate = already_flagged.copy()
    is_duplicate[~already_flagged] = _mark_duplicates(
        high[~already_flagged], low[~already_flagged], doc[~already_flagged]
    )
    return pa.table(
        shards.pack(
            shards.of(doc[is_duplicate], shard_count),
            doc=doc[is_duplicate],
            start=start[is_duplicate],
        )
    )


def _merge_covered_spans(rows: pa.Table, window: int) -> pa.Table:
    doc, start = shards.unpack(rows, "doc", "start")
    order = np.lexsort([start, doc])
    doc, start = doc[order], start[order]
    first_indices = np.flatnonzero(
        arrays.mark_run_starts(doc) | (np.diff(start, prepend=0) > window)
    )
    stops = start[np.append(first_indices[1:], len(doc)) - 1] + window
    offsets = np.append(
        np.flatnonzero(arrays.mark_run_starts(doc[first_indices])), len(first_indices)
    )
    spans = {
        "starts": arrays.to_list_array(start[first_indices], offsets),
        "stops": arrays.to_list_array(stops, offsets),
    }
    return pa.table({"doc_id": doc[first_indices[offsets[:-1]]], **spans})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each span of words, and its trailing whitespace, from the text."""
    for batch in arrays.slice_text_batches(batches):
        data, offsets = arrays.text_bytes(batch["text"])
        is_space = (data == ord(" ")) | (data - ord("\t") < 5)
        after_space = np.append(True, is_space)
        after_space[offsets] = True
        word_starts = np.append(np.flatnonzero(after_space[:-1] & ~is_space), len(data))
        word_offsets = np.searchsorted(word_starts, offsets)

        row_idx, starts, stops = _clip_spans(batch, np.diff(word_offsets))
        left = word_starts[word_offsets[row_idx] + starts]
        drop_idx = arrays.concat_ranges(
            left,
            np.minimum(word_starts[word_offsets[row_idx] + stops], offsets[row_idx + 1])
            - left,
        )
        deduplicated_text = arrays.to_string_array(
            np.delete(data, drop_idx), offsets - np.searchsorted(drop_idx, offsets)
        )
        n_words = pa.array(np.diff(word_offsets))
        yield batch.drop_columns("text").append_column(
            "text", deduplicated_text
        ).append_column("n_words", n_words)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, *, counters_per_key: float = 8
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text``, and the ``removed`` spans of word
    positions. Words are split on ASCII whitespace and compared exactly. Repeats within a document are kept, and
    windows are matched against the original input. Lowering ``counters_per_key`` shrinks the sketch, which increases
    runtime but does not affect the result.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are not truncated.
    Rows sharing an id are treated as copies of one document: they are not deduplicated against each other, and all
    are returned.
    """
    if window < 1:
        raise ValueError(f"A window must have at least one word: {window}")
    docs = select_texts(docs)
    candidates = find_candidate_windows(docs, window, counters_per_key=counters_per_key)
    total_length_sql = "aggregate(zip_with(stops, starts, (stop, start) -> stop - start), 0L, (total, size) -> total + size)"
    candidates, metrics = materialize_observed(
        candidates, windows=F.sum(expr(total_length_sql))
    )
    shard_count = shards.count(
        docs.sparkSession, (metrics["windows"] or 0) / WINDOWS_PER_SHARD
    )

    # Both joins reuse the same shuffle of the texts. A shuffle hash join built on the small side avoids sorting them.
    candidate_docs = docs.join(
        candidates.hint("shuffle_hash"), "doc_id"
    ).sortWithinPartitions("doc_id")
    sharded = map_batches(
        candidate_docs,
        partial(_partition_windows, window=window, shard_count=shard_count),
        _OCCURRENCES_SCHEMA,
    )
    duplicates = shards.apply(
        sharded,
        shard_count,
        partial(_find_shard_duplicates, shard_count=shard_count),
        _DUPLICATES_SCHEMA,
    )
    spans = shards.apply(
        duplicates,
        shard_count,
        partial(_merge_covered_spans, window=window),
        _SPANS_SCHEMA,
    )
    docs_with_spans = docs.join(spans.hint("shuffle_hash"), "doc_id", "left")
    deduplicated = map_batches(
        docs_with_spans, _remove_spans, f"{_SPANS_SCHEMA}, text string, n_words long"
    )
    removed_sql = "zip_with(starts, stops, (start, stop) -> named_struct('start', start, 'stop', stop))"
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        f"coalesce({total_length_sql}, 0) as n_removed",
        "text",
        f"coalesce({removed_sql}, array()) as removed",
    )
