"""Graph algorithms built on iterative joins. Edges have ``source`` and ``target`` columns of one orderable type.

None of the algorithms has a depth limit. Each pass runs several hops in one Spark query and is then materialized to
shared storage, which truncates the lineage and lets the job survive executor loss. Messages to high-degree nodes are
combined map-side before the shuffle. Hops are written in SQL so that Spark analyses each pass once, rather than
once per DataFrame method call.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from repocensus.operators.skew import join_hot_keys
from repocensus.workspace import materialize, materialize_observed

HOPS_PER_PASS = 6
# Maximum origins per list; a node reached by more origins has multiple lists.
ORIGINS_PER_LIST = 1 << 19


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("target as source", "source as target")


def assign_unique_ids(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` with a unique ID in column ``name``. IDs have few gaps if partitions are evenly sized."""
    # monotonically_increasing_id stores the row index in the lower 33 bits and the partition ID in the upper bits.
    partition_id = f"shiftright({name}, 33)"
    row_index = f"({name} & {(1 << 33) - 1})"
    with_ids = df.withColumn(name, monotonically_increasing_id())
    with_ids, maxima = materialize_observed(
        with_ids, part=expr(f"max({partition_id})"), place=expr(f"max({row_index})")
    )
    num_partitions, max_partition_size = (
        (maxima[key] or 0) + 1 for key in ("part", "place")
    )
    id_type = "int" if num_partitions * max_partition_size < 1 << 31 else "bigint"
    return with_ids.withColumn(
        name, expr(f"{id_type}({row_index} * {num_partitions} + {partition_id})")
    )


def index_graph(
    edges: DataFrame, *extra_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` with an ID (``number``) and the edges between IDs, which shuffle more cheaply than names."""
    nodes = reduce(
        DataFrame.union,
        extra_nodes,
        edges.selectExpr("explode(array(source, target)) as node"),
    )
    nodes = assign_unique_ids(nodes.distinct(), "number")
    for endpoint in ("source", "target"):
        edges = (
            edges.join(nodes.toDF(endpoint, "number"), endpoint)
            .withColumn(endpoint, col("number"))
            .drop("number")
        )
    return nodes, materialize(edges)


def _build_propagation_sql(run_keys: Sequence[str], sent: str, merge: str) -> str:
    """Build SQL that propagates ``{frontier}`` along ``{edges}`` and selects new or changed ``{known}`` values.

    Each hop is an inner join, so Spark can split skewed keys on either side; as in ``join_hot_keys``, the hash
    condition enables this. A value is flagged ``unsent`` if it changed on the last hop of the pass.
    """
    keys_sql = "".join(f"{name}, " for name in run_keys)
    hop_sql = "SELECT * FROM {frontier}"
    hop_queries = [f"SELECT {keys_sql} node, value, 0 AS hop FROM {{known}}"]
    for hop in range(1, HOPS_PER_PASS + 1):
        hop_sql = f"""
            SELECT {keys_sql} node, {merge.format("value")} AS value
            FROM (SELECT {keys_sql} target AS node, {sent} AS value
                  FROM ({hop_sql}) JOIN {{edges}} ON node = source AND xxhash64(node) = xxhash64(source))
            GROUP BY {keys_sql} node"""
        hop_queries.append(f"SELECT *, {hop} FROM ({hop_sql})")
    new_value, old_value, propagated_value = (
        merge.format(f"if(hop <= {n}, value, null)")
        for n in (HOPS_PER_PASS, 0, HOPS_PER_PASS - 1)
    )
    return f"""
        SELECT {keys_sql} node, best AS value, best IS DISTINCT FROM sent_on AS unsent
        FROM (SELECT {keys_sql} node, {new_value} AS best, {old_value} AS known, {propagated_value} AS sent_on
              FROM ({" UNION ALL ".join(hop_queries)}) GROUP BY {keys_sql} node)
        WHERE best IS DISTINCT FROM known"""


def _get_run_key_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("node", "value")]


def _compute_propagation_updates(
    start: DataFrame, edges: DataFrame, sent: str, merge: str
) -> DataFrame:
    """Return the initial values and the updates from every ``propagate`` pass. Each pass writes only changed values."""
    pass_sql = _build_propagation_sql(_get_run_key_columns(start), sent, merge)
    # Spark would infer this filter only where one hop feeds the next, preventing reuse of that hop's subplan.
    edges = edges.filter("source is not null and target is not null")
    known = frontier = materialize(start)
    while True:
        updates = start.sparkSession.sql(
            pass_sql, frontier=frontier, known=known, edges=edges
        )
        updates, counts = materialize_observed(updates, unsent=count_if("unsent"))
        known = known.unionByName(updates.drop("unsent"))
        frontier = updates.filter("unsent")
        if not counts["unsent"]:
            return known


def propagate(
    start: DataFrame, edges: DataFrame, *, sent: str = "value", merge: str = "min({})"
) -> DataFrame:
    """Propagate node values along edges, aggregating incoming messages, until the values converge.

    ``start`` has ``node`` and ``value`` columns; any other columns identify independent runs over the same edges.
    ``sent`` is the SQL expression for a message, in terms of ``value`` and ``target``. ``merge`` is an aggregate of
    ``{}`` that must be order-independent and idempotent, such as a minimum or set union. ``edges`` is read in every
    pass, so it should be materialized.
    """
    grouped_updates = _compute_propagation_updates(start, edges, sent, merge).groupBy(
        *_get_run_key_columns(start), "node"
    )
    return grouped_updates.agg(expr(merge.format("value")).alias("value"))


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every reachable ``node`` with lists of the ``origins`` that reach it.

    An ``origin`` is a small non-negative integer that starts from each ``node`` paired with it in ``origins``.
    Origins are packed into bitmasks, so one message carries up to 64 of them.
    """
    by_node = origins.groupBy(expr("origin - origin % 64 as lowest"), "node")
    start = by_node.agg(expr("bit_or(shiftleft(1L, origin % 64)) as value"))
    # Use a sort-merge join: a broadcast would collect one side on the driver in every pass or hop.
    reachable = propagate(start, edges.hint("merge"), merge="bit_or({})")
    return reachable.selectExpr(
        "node",
        "filter(sequence(lowest, lowest + 63), n -> getbit(value, n % 64) = 1) origins",
    )


def _build_label_propagation_sql(max_labels: int | None) -> str:
    """Build SQL for the labels that nodes receive from ``{frontier}``, by ``hop``, excluding ``{known}`` labels.

    Skewed keys can be split as in ``_build_propagation_sql``.
    """
    limit_template = f"slice(sort_array({{}}), 1, {max_labels})" if max_labels else "{}"
    hop_sql = "SELECT * FROM {frontier}"
    hop_queries = ["SELECT node, block, labels, 0 AS hop FROM {known}"]
    stack_args = []
    for hop in range(1, HOPS_PER_PASS + 1):
        hop_sql = f"""
            SELECT target AS node, block, {limit_template.format("array_distinct(flatten(collect_list(labels)))")} AS labels
            FROM ({hop_sql}) JOIN {{edges}} ON node = source AND xxhash64(node) = xxhash64(source)
            GROUP BY target, block"""
        hop_queries.append(f"SELECT *, {hop} FROM ({hop_sql})")
        incoming = f"hop{hop}"
        seen = f"concat({', '.join(f'hop{n}' for n in range(hop))})"
        retained = (
            limit_template.format(f"array_union({incoming}, {seen})")
            if max_labels
            else incoming
        )
        stack_args.append(
            f"{hop}, if(size({incoming}) = 0, {incoming}, array_except({retained}, {seen}))"
        )
    by_hop = (
        f"flatten(collect_list(labels) FILTER (WHERE hop = {n})) AS hop{n}"
        for n in range(HOPS_PER_PASS + 1)
    )
    return f"""
        SELECT * FROM (
            SELECT node, block, stack({HOPS_PER_PASS}, {", ".join(stack_args)}) AS (hop, labels)
            FROM (SELECT node, block, {", ".join(by_hop)} FROM ({" UNION ALL ".join(hop_queries)}) GROUP BY node, block))
        WHERE size(labels) > 0"""


def _propagate_labels(
    start: DataFrame, edges: DataFrame, max_labels: int | None = None
) -> DataFrame:
    """Return the ``labels`` that first reach each ``node`` at each ``depth``, separately for each ``block``.

    Labels are sent along an edge as one list, and each pass starts only from those that arrived on the last hop. If
    ``max_labels`` is set, a node accepts a label only if it is among the ``max_labels`` smallest it has seen.
    """
    pass_sql = _build_label_propagation_sql(max_labels)
    # Filter as in ``_compute_propagation_updates``. The hint avoids a broadcast via the driver in every pass or hop.
    edges = edges.filter("source is not null and target is not null").hint("merge")
    known = frontier = materialize(
        start.selectExpr("node", "block", "labels", "0 as depth")
    )
    for base_depth in count(0, HOPS_PER_PASS):
        updates = start.sparkSession.sql(
            pass_sql, frontier=frontier, known=known, edges=edges
        )
        updates = updates.selectExpr(
            "node", "block", "labels", f"hop + {base_depth} as depth"
        )
        is_frontier = col("depth") == base_depth + HOPS_PER_PASS
        updates, counts = materialize_observed(updates, unsent=count_if(is_frontier))
        known = known.union(updates)
        frontier = updates.filter(is_frontier)
        if not counts["unsent"]:
            return known


def compute_shortest_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, with the shortest path length as ``depth``.

    An ``origin`` is an integer ID, e.g. from ``assign_unique_ids``, that starts from each ``node`` paired with it in
    ``origins``. The search is breadth-first, so the first depth found is final and each row is written once.
    """
    by_node = origins.groupBy("node", expr(f"origin div {ORIGINS_PER_LIST} as block"))
    reachable = _propagate_labels(
        by_node.agg(collect_set("origin").alias("labels")), edges
    )
    return materialize(
        reachable.selectExpr("explode(labels) as origin", "node", "depth")
    )


def find_smallest_labels(
    node_labels: DataFrame, edges: DataFrame, size: int
) -> DataFrame:
    """Return the ``size`` smallest ``labels`` per ``node``, sorted, from its own ``label`` and its ancestors'."""
    propagated = _propagate_labels(
        node_labels.selectExpr("node", "0 as block", "array(label) as labels"),
        edges,
        size,
    )
    return propagated.groupBy("node").agg(
        expr(f"slice(sort_array(flatten(collect_list(labels))), 1, {size}) as labels")
    )


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with no predecessor or no successor, which cannot be on a cycle. This usually removes most edges."""
    with_incoming = edges.selectExpr("target as source").distinct()
    with_outgoing = edges.selectExpr("source as target").distinct()
    return join_hot_keys(
        join_hot_keys(edges, with_incoming, ["source"], "left_semi"),
        with_outgoing,
        ["target"],
        "left_semi",
    )


def _find_min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Find the smallest ``ancestor`` and ``descendant`` of each ``node``, including the node itself.

    Both are computed in one traversal over a forward and a reversed copy of the graph.
    """
    forward, backward = (
        df.selectExpr(
            *(
                f"struct({is_forward} as forward, {endpoint} as id) as {endpoint}"
                for endpoint in ("source", "target")
            )
        )
        for df, is_forward in [(edges, True), (reverse_edges(edges), False)]
    )
    combined_edges = forward.union(backward)
    nodes = combined_edges.selectExpr(
        "explode(array(source, target)) as node"
    ).distinct()
    return (
        propagate(nodes.selectExpr("node", "node.id as value"), combined_edges)
        .groupBy(expr("node.id as node"))
        .agg(
            expr("min(value) filter (where node.forward) as ancestor"),
            expr("min(value) filter (where not node.forward) as descendant"),
        )
    )


def _find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the ID (``number``) of each node in a multi-node strongly connected ``component``. IDs must be integers.

    All nodes in a component share the same smallest ancestor and smallest descendant, so that pair splits the graph
    into subgraphs that no cycle spans. If the two are the same node, the subgraph is that node's component. The
    remaining subgraphs are trimmed and split again in parallel until none is left.
    """
    components = [edges.limit(0).toDF("number", "component")]
    while True:
        edges, counts = materialize_observed(
            _trim_acyclic_edges(edges), edges=F.count("*")
        )
        if not counts["edges"]:
            return reduce(DataFrame.union, components).distinct()
        labels = _find_min_ancestor_and_descendant(edges)
        labelled_edges = join_hot_keys(
            edges, labels.withColumnRenamed("node", "source"), ["source"]
        )
        target_labels = labels.withColumnRenamed("node", "target")
        internal_edges = materialize(
            join_hot_keys(labelled_edges, target_labels, target_labels.columns)
        )
        components.append(
            internal_edges.filter("ancestor = descendant").select("source", "ancestor")
        )
        edges = internal_edges.filter("ancestor != descendant").select(
            "source", "target"
        )


def find_cycle_groups(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the smallest node of its strongly connected component as ``group``."""
    nodes = edges.groupBy(col("source").alias("node")).agg(
        expr("bool_or(source = target) as has_loop")
    )
    # Integer IDs are cheaper to compare than names, and assigning them in hash order splits long cycle chains evenly.
    sorted_by_hash = nodes.sortWithinPartitions(F.hash("node"))
    nodes = materialize(
        sorted_by_hash.withColumn("number", monotonically_increasing_id())
    )
    for endpoint in ("source", "target"):
        node_ids = nodes.selectExpr(f"node as {endpoint}", "number")
        edges = (
            join_hot_keys(edges, node_ids, [endpoint])
            .withColumn(endpoint, col("number"))
            .drop("number")
        )

    members = nodes.join(
        _find_strongly_connected_components(edges.filter("source != target")),
        "number",
        "left",
    )
    members = members.filter("has_loop or component is not null")
    members = materialize(
        members.selectExpr("node", "coalesce(component, number) as component")
    )
    groups = members.groupBy("component").agg(F.min("node").alias("group"))
    return join_hot_keys(members, groups, ["component"]).drop("component")


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("group")).toDF("group", "lowest")
    return join_hot_keys(links, min_neighbours, ["group"], "left").selectExpr(
        "node", "coalesce(lowest, group) as group", "lowest is not null as moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("group").alias("lowest"))
    relinked = join_hot_keys(links, min_neighbours, ["node"]).selectExpr(
        "if(group = lowest, node, group) as node",
        "lowest as group",
        "moved or group != lowest as moved",
    )
    return relinked.groupBy("node", "group").agg(F.max("moved").alias("moved"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node (``group``) of its weakly connected component, omitting that node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in a logarithmic number of passes on a long chain.
    """
    links = edges.filter("source != target").selectExpr(
        "greatest(source, target) as node", "least(source, target) as group"
    )
    while True:
        links, counts = materialize_observed(
            _small_star(_large_star(links)), moved=count_if("moved")
        )
        if not counts["moved"]:
            return links.drop("moved")


def compute_page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` within the relative ``tolerance``. Edges must be distinct.

    Each node starts with one unit of rank and propagates a damped share of the rank it receives. A node's
    accumulated rank is proportional to its PageRank, including when dangling nodes distribute their score
    uniformly. The largest residual (rank not yet propagated) bounds every node's relative error.
    """
    edge_weights = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    # Without the hint, Spark would collect edges that are small on disk to the driver for a broadcast in every pass.
    edges = materialize(
        join_hot_keys(edges, edge_weights.hint("merge"), ["source"])
    ).hint("merge")
    pass_sql = "SELECT * FROM {amounts}"
    for _ in range(HOPS_PER_PASS):
        pass_sql = f"""
            SELECT node, max(received) + sum(arrived) AS received, sum(arrived) AS unsent
            FROM (SELECT stack(2, node, received, 0D, target, 0D, unsent * share) AS (node, received, arrived)
                  FROM ({pass_sql}) LEFT JOIN {{edges}} ON node = source AND xxhash64(node) = xxhash64(source))
            WHERE node IS NOT NULL GROUP BY node"""

    ranks = nodes.selectExpr("node", "1D as received", "1D as unsent")
    while True:
        ranks = nodes.sparkSession.sql(pass_sql, amounts=ranks, edges=edges)
        ranks, metrics = materialize_observed(
            ranks, total=F.sum("received"), largest=F.max("unsent")
        )
        if (metrics["largest"] or 0) <= tolerance:
            return ranks.select(
                "node", (col("received") / lit(metrics["total"])).alias("score")
            )
