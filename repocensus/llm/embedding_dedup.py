"""Near-duplicate embedding detection using an inverted multi-index (see ``multi_index``).

Each vector is indexed in its nearest (primary) cell and probes as many neighbouring cells as the target recall
requires. Spark groups each cell's indexed vectors (hosts) with the query vectors that probe it (guests). The grid
scales with the table to keep cells small. Large cells are split into tiles of bounded size, and each tile returns
one row per vector rather than one per pair.

Probing uses compact quantized codes (see ``vector_codes``), which introduce no false negatives. A full vector is
shuffled only to tiles where its code has a candidate match, which is then verified by exact cosine similarity.

Large duplicate groups cost no more than other vectors. Identical vectors are deduplicated before the search. Near
duplicates form a dense cluster (the ``crowd`` column): all members are within half the threshold angle of one
centroid, so they are guaranteed to match and their links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from repocensus.llm import arrays, corpus, multi_index, shards, vector_codes
from repocensus.operators.graph import find_connected_components
from repocensus.operators.skew import broadcast_if_small, join_hot_keys
from repocensus.workers import map_batches
from repocensus.workspace import materialize, materialize_observed

TILE_SIDE = 512
_MAX_CROWDS, _MIN_SAMPLED_CROWD = 256, 8
_IS_VALID_EMBEDDING = "forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
_DIGEST = "struct(xxhash64(embedding) as high, xxhash64(1, embedding) as low, size(embedding) as width) as digest"
_TILE_KEYS = ("cell", "host_part", "guest_part")
_LINKS_SCHEMA = "id long, links long, root long"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.from_list_array(vectors)[0].reshape(len(vectors), -1)


class _Index(NamedTuple):
    grid: multi_index.Grid
    margin: float
    centres: np.ndarray
    crowd_cosine: float

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each vector with its probed ``cells`` (primary cell first), ``crowd``, ``code`` and ``error``.

        Vectors of different dimensions use separate cells. ``crowd`` is 0 for vectors outside any dense cluster.
        """
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for length in np.unique(lengths).tolist():
                same_length_rows = batch.filter(lengths == length)
                for start in range(0, len(same_length_rows), self.grid.rows_at_once):
                    yield self._route_alike(
                        same_length_rows.slice(start, self.grid.rows_at_once), length
                    )

    def _route_alike(self, batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
        embeddings = _to_matrix(batch["embedding"])
        vectors = multi_index.normalize_rows(embeddings, self.grid.width)
        row_indices, cells = multi_index.probe_cells(self.grid, vectors, self.margin)
        cells = arrays.to_list_array(
            cells + (length << 40),
            np.searchsorted(row_indices, np.arange(len(batch) + 1)),
        )
        in_cluster = (vectors @ self.centres.T >= self.crowd_cosine) & (
            length == self.grid.width
        )
        cluster_ids = np.pad(in_cluster, [(0, 0), (1, 0)]).argmax(axis=1)
        codes, errors = vector_codes.encode(
            multi_index.normalize_rows(embeddings, length)
        )
        columns = [batch["id"], batch["digest"], cells, cluster_ids, codes, errors]
        return pa.record_batch(
            columns, ["id", "digest", "cells", "crowd", "code", "error"]
        )


def _fit_index(
    sample: np.ndarray,
    count: int,
    cell_size: int,
    threshold: float,
    recall: float,
    seed: int,
) -> _Index:
    rng = np.random.default_rng(seed)
    neighbours = multi_index.find_first_neighbours(sample, threshold)
    is_dup = neighbours < np.arange(len(sample))
    # Exclude duplicates: they would pull many centroids together, and each would then probe all of those cells.
    num_centroids = min(math.ceil(math.sqrt(count / cell_size)), (~is_dup).sum())
    grid = multi_index.train_grid(sample[~is_dup], num_centroids, rng)

    # The target recall must hold for both observed pairs and worst-case pairs exactly at the threshold.
    anchors = sample[rng.integers(len(sample), size=4_000)]
    pair_sets = (sample[is_dup], sample[neighbours[is_dup]]), (
        anchors,
        multi_index.sample_vectors_at_cosine(anchors, threshold, rng),
    )
    margin = max(multi_index.margin_for(grid, *pairs, recall) for pairs in pair_sets)

    sizes = np.bincount(neighbours)
    sums = np.zeros_like(sample)
    np.add.at(sums, neighbours, sample)
    largest = np.argsort(-sizes, kind="stable")[:_MAX_CROWDS]
    fills_tile = sizes[largest] >= max(
        _MIN_SAMPLED_CROWD, TILE_SIDE * len(sample) / count
    )
    cluster_centroids = multi_index.normalize_rows(
        sums[largest[fills_tile]], grid.width
    )
    return _Index(
        grid, margin, cluster_centroids, math.sqrt((1 + threshold) / 2) + 1e-9
    )


def _find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each node's connected component. Edges are given as indices into sorted ``ids``."""
    roots = np.arange(len(ids))
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return ids[roots]


def _filter_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Keep rows whose quantized codes have a candidate match in this tile, and drop ``code`` and ``error``."""
    ids, errors, is_indexed, is_query = (
        tile[name].to_numpy() for name in ("id", "error", "is_host", "is_guest")
    )
    decoded = vector_codes.decode(tile["code"].combine_chunks())
    indexed = np.flatnonzero(is_indexed)
    queries = np.flatnonzero(is_query)
    is_candidate = vector_codes.may_reach_threshold(
        threshold,
        decoded[queries] @ decoded[indexed].T,
        errors[queries, None] + errors[indexed],
    )
    is_candidate &= ids[queries, None] != ids[indexed]
    candidate_rows = np.union1d(
        queries[is_candidate.any(axis=1)], indexed[is_candidate.any(axis=0)]
    )
    return tile.drop_columns(["code", "error"]).take(candidate_rows)


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's ``id``, ``links`` count and ``root`` (smallest connected id) within this tile."""
    ids, copies, is_indexed, is_query = (
        tile[name].to_numpy() for name in ("id", "copies", "is_host", "is_guest")
    )
    vectors = multi_index.rescale_rows(_to_matrix(tile["embedding"]))
    sq_norms = np.square(vectors).sum(axis=1)
    indexed = np.flatnonzero(is_indexed)
    queries = np.flatnonzero(is_query)
    cosines = (
        vectors[queries]
        @ vectors[indexed].T
        / np.sqrt(np.outer(sq_norms[queries], sq_norms[indexed]))
    )
    query_rows, match_rows = np.nonzero(
        (cosines >= threshold) & (ids[queries, None] != ids[indexed])
    )
    query_rows = queries[query_rows]
    match_rows = indexed[match_rows]

    # If two vectors probe each other's primary cell, count the pair once, with the smaller id as the query.
    cells, offsets = arrays.from_list_array(tile["cells"])
    primary_cells, primary_idx = np.unique(cells[offsets[:-1]], return_inverse=True)
    probes = np.zeros((len(tile), len(primary_cells)), bool)
    is_primary = np.isin(cells, primary_cells)
    probes[
        arrays.offsets_to_row_indices(offsets)[is_primary],
        np.searchsorted(primary_cells, cells[is_primary]),
    ] = True
    keep_pair = (ids[query_rows] < ids[match_rows]) | ~probes[
        match_rows, primary_idx[query_rows]
    ]
    query_rows = query_rows[keep_pair]
    match_rows = match_rows[keep_pair]

    ids, id_indices = np.unique(ids, return_inverse=True)
    left = id_indices[query_rows]
    right = id_indices[match_rows]
    links = (
        np.bincount(left, copies[match_rows], len(ids))
        + np.bincount(right, copies[query_rows], len(ids))
    ).astype(np.int64)
    return pa.table(
        {"id": ids, "links": links, "root": _find_component_roots(ids, left, right)}
    ).filter(links > 0)


def _assign_tiles(routed: DataFrame) -> DataFrame:
    """Partition each cell's indexed and query vectors by dense cluster, and pair the partitions into tiles.

    Pairs within the same dense cluster are skipped. Assignment uses ids only, so payload columns are not replicated
    until they are shuffled to their tiles.
    """
    probes = routed.selectExpr("id", "crowd", "posexplode(cells) as (step, cell)")
    part_counts = probes.groupBy("cell", "crowd").agg(
        expr(f"ceil(count_if(step = 0) / {TILE_SIDE}) as hosts"),
        expr(f"ceil(count(*) / {TILE_SIDE}) as guests"),
    )
    by_cluster = expr(
        "map_from_entries(collect_list(struct(crowd, struct(crowd, hosts, guests)))) as parts"
    )
    part_counts = (
        part_counts.groupBy("cell")
        .agg(by_cluster)
        .filter("exists(map_values(parts), them -> them.hosts > 0)")
    )
    assigned = join_hot_keys(probes, part_counts, ["cell"]).selectExpr(
        "*",
        "shiftleft(crowd, 32) + pmod(xxhash64(id), greatest(parts[crowd].hosts, 1)) as as_host",
        "shiftleft(crowd, 32) + pmod(xxhash64(id, 1), parts[crowd].guests) as as_guest",
    )

    def build_tiles_expr(side: str, host_part: str, guest_part: str) -> str:
        clusters = f"filter(map_values(parts), them -> them.{side} > 0 and (crowd = 0 or them.crowd != crowd))"
        part_ids = f"sequence(shiftleft(them.crowd, 32), shiftleft(them.crowd, 32) + them.{side} - 1)"
        tile = f"struct({host_part} as host_part, {guest_part} as guest_part)"
        return f"transform(flatten(transform({clusters}, them -> {part_ids})), part -> {tile})"

    query_tiles = build_tiles_expr("hosts", "part", "as_guest")
    index_tiles = build_tiles_expr("guests", "as_host", "part")
    tiled = assigned.selectExpr(
        "*",
        f"inline(if(step = 0, array_union({query_tiles}, {index_tiles}), {query_tiles}))",
    )
    roles = (
        "step = 0 and host_part = as_host as is_host",
        "guest_part = as_guest as is_guest",
    )
    return tiled.selectExpr("id", *_TILE_KEYS, *roles)


def _find_tile_links(
    routed: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    filter_tile, link_tile = (
        partial(func, threshold=threshold)
        for func in (_filter_tile_candidates, _link_tile)
    )
    tiles = _assign_tiles(routed)
    tile_codes = tiles.join(routed.select("id", "code", "error"), "id")
    candidates = materialize(
        shards.apply_to_groups(
            tile_codes, _TILE_KEYS, filter_tile, tiles.schema.toNullable().toDDL()
        )
    )
    candidate_vectors = vectors.join(
        broadcast_if_small(candidates.select("id")), "id", "left_semi"
    )
    payloads = candidate_vectors.join(
        routed.select("id", "digest", "copies", "cells"), ["id", "digest"]
    ).dropDuplicates(["id"])
    return shards.apply_to_groups(
        candidates.join(payloads.drop("digest"), "id"),
        _TILE_KEYS,
        link_tile,
        _LINKS_SCHEMA,
    )


def _find_dense_cluster_links(routed: DataFrame) -> DataFrame:
    members = routed.filter("crowd > 0")
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    return join_hot_keys(members, clusters, ["crowd"]).selectExpr(
        "id", "size - copies as links", "root"
    )


def _sample_vectors(
    vectors: DataFrame, classes: DataFrame, limit: int, seed: int
) -> tuple[np.ndarray, int]:
    """Return up to ``limit`` distinct unit vectors of the most common dimension, and that dimension's total count."""
    width, count = (
        classes.groupBy("digest.width").count().orderBy(desc("count"), "width").first()
    )
    sampled = corpus.sample(
        classes.filter(col("digest.width") == width), "id", limit, count, seed
    )
    rows = (
        vectors.join(broadcast(sampled), ["id", "digest"], "left_semi")
        .dropDuplicates(["id"])
        .drop("digest")
    )
    return (
        multi_index.normalize_rows(
            _to_matrix(rows.toArrow().sort_by("id")["embedding"]), width
        ),
        count,
    )


def _search(
    vectors: DataFrame, classes: DataFrame, index: _Index, threshold: float
) -> DataFrame:
    """Find links within tiles and dense clusters. Routing is map-side, so it stores codes instead of full vectors."""
    key_schema = vectors.select("id", "digest").schema.toNullable().toDDL()
    schema = f"{key_schema}, cells array<long>, crowd long, code binary, error float"
    routed = map_batches(
        vectors.filter(_IS_VALID_EMBEDDING), index.route, schema
    ).dropDuplicates(["id", "digest"])
    routed = materialize(routed.join(classes, ["id", "digest"]))
    return materialize(
        _find_tile_links(routed, vectors, threshold).union(
            _find_dense_cluster_links(routed)
        )
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.99,
    cell_size: int = 128,
    max_sample: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept``. Pairs below the
    threshold are never linked. Recall is approximately ``recall`` at the threshold and higher for more similar
    pairs. Codebooks and the probe margin are fitted on at most ``max_sample`` vectors; all vectors are indexed.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked. Vectors of different
    dimensions are never linked to each other. Duplicate ids produce one row, using one of their valid vectors.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must be above 0 and at most 1.")
    vectors = vectors.filter("vec_id is not null").selectExpr(
        "bigint(vec_id) as id", "embedding", _DIGEST
    )
    valid_digest = expr(f"min(if({_IS_VALID_EMBEDDING}, digest, null)) as digest")
    members = materialize(vectors.groupBy(col("id").alias("vec_id")).agg(valid_digest))
    classes = (
        members.dropna()
        .groupBy("digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    classes, metrics = materialize_observed(classes, classes=F.count("*"))

    if metrics["classes"]:
        index = _fit_index(
            *_sample_vectors(vectors, classes, max_sample, seed),
            cell_size,
            threshold,
            recall,
            seed,
        )
        matches = _search(vectors, classes, index, threshold)
    else:
        matches = vectors.sparkSession.createDataFrame([], _LINKS_SCHEMA)
    components = find_connected_components(
        matches.selectExpr("id as source", "root as target")
    ).withColumnRenamed("node", "id")
    links = (
        matches.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components, "id", "left")
    )
    linked = join_hot_keys(
        members, classes.join(links, "id", "left"), ["digest"], "left"
    )
    return linked.selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) as n_links",
        "coalesce(group, id, vec_id) as component_id",
    ).withColumn("kept", expr("vec_id = component_id"))
