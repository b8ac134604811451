"""Link matching members of arbitrarily large candidate groups without materializing all pairs.

Connectivity is the same as for an all-pairs comparison within each group, but already connected members are not
compared again and only a spanning forest is returned. Large groups are partitioned into slices, with the group's
pivot replicated to each. Members that connect to the pivot within their slice are resolved, so a group of near
duplicates costs one comparison per member. Only unresolved members (``is_stray``) are replicated to the other slices
for comparison, in batches of bounded size (``party``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from repocensus.llm import shards
from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize

Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
"""Takes a table of members and returns a function mapping a row index and candidate indices to a match mask."""


def _find_roots(
    rows: pa.Table,
    matcher: Matcher,
    labels: np.ndarray,
    is_guest: np.ndarray | None = None,
) -> np.ndarray:
    """Return the smallest label in each row's connected component. Rows sharing a label start out connected.

    If ``is_guest`` is given, only pairs of one guest row (from another slice) and one local row are compared.
    """
    matches, roots = matcher(rows), labels.copy()
    unvisited = np.arange(len(rows))
    while len(unvisited) > 1:
        is_reached = labels[unvisited] == labels[unvisited[0]]
        component = unvisited[is_reached].tolist()
        unvisited = unvisited[~is_reached]
        for row in component:
            candidates = (
                unvisited
                if is_guest is None
                else unvisited[is_guest[unvisited] != is_guest[row]]
            )
            if len(candidates) and len(
                neighbours := candidates[matches(row, candidates)]
            ):
                is_reached = np.isin(labels[unvisited], labels[neighbours])
                component += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
        roots[component] = labels[component].min()
    return roots


def _link_slice(rows: pa.Table, matcher: Matcher) -> pa.Table:
    is_pivot = rows["is_pivot"].to_numpy()
    rows = rows.take(np.argsort(~is_pivot, kind="stable"))
    roots = _find_roots(rows, matcher, rows["id"].to_numpy())
    return rows.append_column("root", pa.array(roots)).append_column(
        "is_stray", pa.array(roots != roots[0])
    )


def _link_guest_rows(rows: pa.Table, matcher: Matcher) -> pa.Table:
    labels = rows["root"].to_numpy()
    roots = _find_roots(rows, matcher, labels, rows["is_guest"].to_numpy())
    labels, first_indices = np.unique(labels, return_index=True)
    return pa.table({"source": labels, "target": roots[first_indices]})


def find_spanning_links(
    members: DataFrame,
    groups: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    slice_weight: int,
) -> DataFrame:
    """Return (``source``, ``target``) links with the same connectivity as all matching pairs within groups.

    ``members`` contains ``group`` and ``id``. ``groups`` lists each ``group`` to search with its total ``weight``
    and a ``pivot`` member, ideally a central one. ``payloads`` contains each ``id``, its ``weight`` and any columns
    the matcher needs. Each task holds at most about twice ``slice_weight`` at a time.
    """
    slice_counts = groups.selectExpr(
        "group", "pivot", f"int(ceil(weight / {slice_weight})) as slices"
    )
    slice_expr = "int(pmod(xxhash64(id), slices))"
    assigned = join_hot_keys(members, slice_counts, ["group"]).selectExpr(
        "id",
        "group",
        "slices",
        "id = pivot as is_pivot",
        f"explode(if(id = pivot, sequence(0, slices - 1), array({slice_expr}))) as slice",
    )
    assigned = assigned.join(payloads, "id")
    schema = f"{assigned.schema.toNullable().toDDL()}, root long, is_stray boolean"
    linked = shards.apply_to_groups(
        assigned, ["group", "slice"], partial(_link_slice, matcher=matcher), schema
    )
    # Retain payloads only for multi-slice groups, which need them for cross-slice comparison.
    retained_row = when(
        col("slices") > 1,
        struct("group", "slice", "slices", "is_stray", *payloads.columns),
    )
    linked = materialize(
        linked.select("id", "root", retained_row.alias("row")).filter(
            "id != root or row is not null"
        )
    )

    multi_slice = linked.filter("row is not null").select("root", "row.*")
    batch_counts = (
        multi_slice.filter("is_stray")
        .groupBy("group")
        .agg(expr(f"int(ceil(sum(weight) / {slice_weight})) parties"))
    )
    local_expr = "transform(sequence(0, parties - 1), party -> struct(slice as place, party, false as is_guest))"
    guest_expr = """transform(array_remove(sequence(0, slices - 1), slice),
                            place -> struct(place, int(pmod(xxhash64(id, 1), parties)) as party, true as is_guest))"""
    replicated = join_hot_keys(
        multi_slice, materialize(batch_counts), ["group"]
    ).selectExpr(
        "group",
        "root",
        *payloads.columns,
        f"inline(if(is_stray, concat({local_expr}, {guest_expr}), {local_expr}))",
    )
    cross_slice_links = shards.apply_to_groups(
        replicated,
        ["group", "place", "party"],
        partial(_link_guest_rows, matcher=matcher),
        "source long, target long",
    )
    return (
        cross_slice_links.union(linked.select("id", "root"))
        .filter("source != target")
        .distinct()
    )
