"""Fan out each release's transitive dependencies to all repositories that depend on it.

Releases in larger registries have more transitive dependencies, so (repository, release) pairs grow faster than the
input. To avoid shuffling them, repositories are partitioned into batches, joins find each batch's reachable subgraph,
and each release is sent to a batch once, regardless of how many of its repositories install it. The pairs are
generated in the task that processes the batch, and are aggregated or written there.

Very large repositories are split across several batches, and only their pairs are shuffled for merging.
"""

from __future__ import annotations

from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from repocensus.operators import graph
from repocensus.operators.batch_search import search_batch
from repocensus.operators.skew import join_hot_keys
from repocensus.workers import map_batches
from repocensus.workspace import materialize, materialize_observed

# Both limits apply to repository row counts before transitive expansion.
ROWS_PER_SLICE = 2_000
ROWS_PER_BATCH = 100_000


def collect_as_lists(df: DataFrame, owner: str) -> DataFrame:
    """Group by ``owner`` and collect each other column into a list. All lists share the same order and ``length``."""
    value_cols = [name for name in df.columns if name != owner]
    grouped = (
        df.repartition(owner)
        .groupBy(owner)
        .agg(collect_list(struct(*value_cols)).alias("members"))
    )
    return grouped.selectExpr(
        owner,
        "size(members) as length",
        *(f"members.{name} as {name}" for name in value_cols),
    )


class FanOutResult(NamedTuple):
    """Repository rows and their reachable releases (with ``listed`` array columns), each assigned to a ``batch``."""

    starts: DataFrame
    releases: DataFrame
    listed: list[str]
    sliced_by: str
    whole_batches: range
    sliced_batches: range

    def _searched(
        self, batches: range, plain: list[str], listed: list[str], figures: list[str]
    ) -> DataFrame:
        starts = self.starts.select(
            "batch", "node", lit(True).alias("is_start"), *plain
        )
        releases = self.releases.select(
            "batch", "node", lit(False).alias("is_start"), "target", *listed
        )
        inputs = starts.unionByName(releases, allowMissingColumns=True)
        inputs = inputs.filter(
            col("batch").between(batches[0], batches[-1])
        ).repartitionById(len(batches), "batch")
        schema_template = inputs.selectExpr(
            *plain, *listed, *(f"array(0) as {name}" for name in figures)
        )
        search_fn = partial(search_batch, plain=plain, listed=listed, figures=figures)
        results = map_batches(
            inputs, search_fn, ", ".join(map(" ".join, schema_template.dtypes))
        )
        return results.select(*plain, inline(arrays_zip(*listed, *figures)))

    def rows(self, *names: str) -> DataFrame:
        """Return ``repo``, ``slice`` and the named columns, deduplicated on those columns and ``sliced_by``.

        Only very large repositories have multiple slices, and rows with the same ``sliced_by`` value share a slice.
        ``names`` may include columns from either table, ``depth`` (the minimum number of edges to reach the row) and
        ``sharers`` (the number of rows in the repository with the same ``listed`` values).
        """
        scalar_cols = ["repo", *(name for name in names if name in self.starts.columns)]
        list_cols = [name for name in self.listed if name in (*names, self.sliced_by)]
        metric_cols = [name for name in names if name not in (*scalar_cols, *list_cols)]
        unsliced = self._searched(
            self.whole_batches, scalar_cols, list_cols, metric_cols
        ).selectExpr("repo", "0 as slice", *names)
        if not self.sliced_batches:
            return unsliced

        depth_cols = [name for name in metric_cols if name == "depth"]
        sliced = self._searched(
            self.sliced_batches, [*scalar_cols, "slices"], list_cols, depth_cols
        )
        sliced = sliced.withColumn(
            "slice", pmod(xxhash64(self.sliced_by), "slices").cast("int")
        ).drop("slices")
        sliced = sliced.repartition("repo", "slice")
        merged = (
            sliced.groupBy("slice", *scalar_cols, *list_cols).agg(
                expr("min(depth) depth")
            )
            if depth_cols
            else sliced.distinct()
        )
        if "sharers" in metric_cols:
            merged = merged.withColumn(
                "sharers",
                count("*").over(Window.partitionBy("repo", "slice", *list_cols)),
            )
        return unsliced.union(merged.select(unsliced.columns))


def _compute_batch_count(row_count: int, cores: int) -> int:
    """Return the fewest batches that keep cores busy and bound task size, since each duplicates common releases."""
    return max(
        min(cores, ceil(row_count / ROWS_PER_SLICE)), ceil(row_count / ROWS_PER_BATCH)
    )


def fan_out(
    direct_deps: DataFrame,
    release_lists: DataFrame,
    join_key: str,
    sliced_by: str,
    links: DataFrame | None = None,
) -> FanOutResult:
    """Join each ``repo`` row to the ``collect_as_lists`` output for its release and all transitive dependencies.

    ``join_key`` is the release ID column, and ``links`` are edges between IDs. All three tables are read repeatedly.
    """
    direct_deps, release_lists = (
        df.withColumnRenamed(join_key, "node") for df in (direct_deps, release_lists)
    )
    links = (
        direct_deps.selectExpr("node as source", "node as target").limit(0)
        if links is None
        else links
    )
    # Force sort-merge joins: these lists must not be broadcast even if they look small on disk.
    release_lists, adjacency = release_lists.hint("merge"), collect_as_lists(
        links, "source"
    ).selectExpr("source as node", "target").hint("merge")

    row_counts = (
        join_hot_keys(direct_deps, release_lists, ["node"], "left")
        .groupBy("repo")
        .agg(expr("sum(nvl(length, 1)) as load"))
    )
    is_large = expr(f"repo is not null and load > {ROWS_PER_SLICE}")
    row_counts, totals = materialize_observed(
        row_counts,
        whole=F.sum(when(~is_large, col("load"))),
        sliced=F.sum(when(is_large, col("load"))),
    )
    cores = direct_deps.sparkSession.sparkContext.defaultParallelism
    num_unsliced = _compute_batch_count(totals["whole"] or 1, cores)
    num_sliced = _compute_batch_count(totals["sliced"] or 0, cores)
    # Each of these repositories exceeds ROWS_PER_SLICE rows, so there are few enough to broadcast.
    large_repos = row_counts.filter(is_large).selectExpr(
        "repo", f"int(ceil(load / {ROWS_PER_SLICE})) as slices"
    )
    batch_sql = f"int(if(slices is null, pmod(xxhash64(repo), {num_unsliced}), {num_unsliced} + pmod(xxhash64(node), {num_sliced or 1})))"
    starts = direct_deps.join(broadcast(large_repos), "repo", "left").withColumn(
        "batch", expr(batch_sql)
    )

    reachable = graph.find_reachable_nodes(
        starts.selectExpr("batch as origin", "node"), links
    )
    releases = materialize(
        reachable.join(adjacency, "node", "left").join(
            release_lists.drop("length"), "node", "left"
        )
    )
    releases = releases.withColumn("batch", explode("origins"))
    list_cols = release_lists.drop("node", "length").columns
    return FanOutResult(
        starts,
        releases,
        list_cols,
        sliced_by,
        range(num_unsliced),
        range(num_unsliced, num_unsliced + num_sliced),
    )
