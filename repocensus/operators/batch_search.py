"""The task-local step of ``fan_out``: traverse the dependency subgraph for one batch of repositories."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from repocensus.workers import Batches

# Limit on the number of concurrent searches times the releases, edges and members that each one could visit.
CELLS_AT_ONCE = 1 << 25
ROWS_AT_ONCE = 1 << 15
METRIC_COLUMNS = ("depth", "sharers")


class _AdjacencyLists:
    """One list of integers per release, stored as a flat array with list lengths taken from ``list_array``."""

    def __init__(self, list_array: pa.ListArray, values: np.ndarray) -> None:
        self.lengths = list_array.value_lengths().fill_null(0).to_numpy()
        self.values = values
        self.ends = self.lengths.cumsum()

    def explode(
        self, search_ids: np.ndarray, release_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[release_indices]
        offsets = (self.ends[release_indices] - lengths.cumsum()).repeat(lengths)
        return (
            search_ids.repeat(lengths),
            self.values[offsets + np.arange(len(offsets))],
        )


def _factorize_rows(columns: Sequence[pa.Array]) -> tuple[list[pa.Array], np.ndarray]:
    """Return the distinct rows, grouped by their first column, and each input row's index into them."""
    row_codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        _, first_indices, row_codes = np.unique(
            row_codes * len(column) + codes, return_index=True, return_inverse=True
        )
    return [column.take(first_indices) for column in columns], row_codes


def _mark_visited(
    visited: np.ndarray, search_ids: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark (search, item) pairs in the ``visited`` matrix and return the newly visited pairs, deduplicated."""
    cells = search_ids * visited.shape[1] + items
    flat_visited = visited.reshape(-1)
    cells = np.sort(cells[~flat_visited[cells]])
    flat_visited[cells] = True
    return np.divmod(
        np.concatenate([cells[:1], cells[1:][cells[1:] != cells[:-1]]]),
        visited.shape[1],
    )


def _breadth_first_search(
    search_ids: np.ndarray,
    starts: np.ndarray,
    links: _AdjacencyLists,
    members: _AdjacencyLists,
) -> Iterator[np.ndarray]:
    """Yield arrays of search ID, member ID and minimum depth, one per chunk of consecutive searches."""
    sizes = (len(links.lengths), len(members.values))
    num_searches = search_ids.max() + 1
    step = np.clip(CELLS_AT_ONCE // (sum(sizes) + len(links.values)), 1, num_searches)
    visited_releases, visited_members = (np.zeros((step, size), bool) for size in sizes)
    order = search_ids.argsort()
    for chunk, rows in enumerate(
        np.split(
            order, search_ids[order].searchsorted(np.arange(step, num_searches, step))
        )
    ):
        levels = [
            _mark_visited(
                visited_releases, search_ids[rows] - chunk * step, starts[rows]
            )
        ]
        while len(levels[-1][0]):
            levels.append(_mark_visited(visited_releases, *links.explode(*levels[-1])))
        new_pairs = [
            _mark_visited(visited_members, *members.explode(*level)) for level in levels
        ]
        search_idx, member_idx = np.hstack(new_pairs)
        visited_releases[*np.hstack(levels)] = visited_members[
            search_idx, member_idx
        ] = False
        yield np.stack(
            [
                search_idx + chunk * step,
                member_idx,
                np.arange(len(new_pairs)).repeat([len(ids) for ids, _ in new_pairs]),
            ]
        )


def _with_shared_counts(
    results: Iterator[np.ndarray], repo_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Append each member's search count within its repository. ``repo_ids`` must be non-decreasing by search ID."""

    def append_counts(rows: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(
            repo_ids[rows[0]] << 32 | rows[1], return_inverse=True, return_counts=True
        )
        return np.vstack([rows, counts[inverse]])

    pending = np.empty((3, 0), np.int64)
    for rows in results:
        pending = np.hstack([pending, rows])
        is_complete = repo_ids[pending[0]] < repo_ids[pending[0].max(initial=0)]
        yield append_counts(pending[:, is_complete])
        pending = pending[:, ~is_complete]
    yield append_counts(pending)


def search_batch(
    parts: Batches, plain: Sequence[str], listed: Sequence[str], figures: Sequence[str]
) -> Batches:
    """For each distinct ``plain`` key, yield lists of the distinct reachable ``listed`` values and their metrics.

    ``figures`` names the metrics. Rows flagged ``is_start`` hold the scalar ``plain`` columns (``repo`` first) and a
    ``node``. Each reachable node has one more row, with the ``listed`` arrays and its ``target`` adjacency list.
    """
    if not (parts := list(parts)):
        return
    batch = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    is_start = batch["is_start"].to_numpy(zero_copy_only=False)
    starts = batch.filter(is_start)
    releases = batch.filter(~is_start).sort_by("node")
    find_node_indices = releases["node"].to_numpy().searchsorted
    search_keys, search_ids = _factorize_rows([starts[name] for name in plain])
    members, member_ids = _factorize_rows([releases[name].flatten() for name in listed])
    links = _AdjacencyLists(
        releases["target"], find_node_indices(releases["target"].flatten().to_numpy())
    )
    release_members = _AdjacencyLists(releases[listed[0]], member_ids)

    results = _breadth_first_search(
        search_ids, find_node_indices(starts["node"].to_numpy()), links, release_members
    )
    if "sharers" in figures:
        results = _with_shared_counts(results, _factorize_rows(search_keys[:1])[1])
    for rows in results:
        order = rows[0].argsort(kind="stable")
        for batch_start in range(0, len(order), ROWS_AT_ONCE):
            search_idx, member_idx, *metrics = rows.take(
                order[batch_start : batch_start + ROWS_AT_ONCE], axis=1
            )
            offsets = np.flatnonzero(np.diff(search_idx, prepend=-1, append=-1)).astype(
                np.int32
            )
            values = [column.take(member_idx) for column in members]
            values += (
                pa.array(metrics[METRIC_COLUMNS.index(name)], pa.int32())
                for name in figures
            )
            columns = [column.take(search_idx[offsets[:-1]]) for column in search_keys]
            columns += (pa.ListArray.from_arrays(offsets, column) for column in values)
            yield pa.record_batch(columns, names=[*plain, *listed, *figures])
