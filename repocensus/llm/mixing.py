"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated once per epoch. An entry's virtual finish time
is its queue's cumulative size, including the entry, divided by the source's target. Sorting by finish time
interleaves the sources so that every prefix has the target proportions, and the mix is the prefix that fits the
budget. The queues and the global sort are range-partitioned to support any number of sources of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from repocensus.llm.corpus import WORD_PATTERN, select_texts
from repocensus.operators.ordering import (
    with_sequence_position,
    partition_by_range,
    with_global_rank,
)
from repocensus.operators.skew import broadcast_if_small, join_hot_keys
from repocensus.workspace import materialize, materialize_observed

# Non-null join key for each source. Preserves the sources' sort order, with nulls last.
_QUEUE_KEY_EXPR = "coalesce(concat('+', source), 'null') as queue"


class Mix(NamedTuple):
    documents: DataFrame
    """One row per ``doc_id`` with ``size``, ``source_size``, ``target``, ``taken`` (sampled size) and ``copies``."""
    order: DataFrame
    """One row per sampled ``doc_id`` and ``epoch``, with ``start`` as the cumulative size of the preceding rows."""


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        docs.filter("doc_id is not null")
        .select("source")
        .distinct()
        .selectExpr("source", _QUEUE_KEY_EXPR)
    )
    weight = lit([float(value) for value in cycle])[
        ((col("rank") - 1) % len(cycle)).cast("int")
    ]
    return with_global_rank(sources, col("queue")).select(
        "source", weight.alias("weight")
    )


def _allocate_budget(queues: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing shortfalls until no target exceeds its queue's capacity."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget_per_weight = 0.0
    prev_exhausted_count = None
    while True:
        is_exhausted = capacity <= weight * budget_per_weight
        exhausted_count, allocated, active_weight = queues.agg(
            count_if(is_exhausted),
            F.sum(when(is_exhausted, capacity)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if exhausted_count == prev_exhausted_count or not active_weight:
            return queues.select(
                "queue",
                "source_size",
                least(capacity, weight * budget_per_weight).alias("target"),
            )
        budget_per_weight = max(
            budget_per_weight, (budget - (allocated or 0)) / active_weight
        )
        prev_exhausted_count = exhausted_count


def _interleave_sources(
    doc_sizes: DataFrame, targets: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    shuffled = doc_sizes.filter("size > 0").withColumn(
        "draw", xxhash64("doc_id", lit(seed))
    )
    sort_keys = ["draw", "doc_id"]
    queued = with_sequence_position(
        partition_by_range(shuffled, "queue", *sort_keys),
        ["queue"],
        sort_keys,
        weight="size",
    )
    entries = join_hot_keys(queued, targets, ["queue"]).filter("target > 0")
    entries = entries.withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    ).selectExpr(
        "doc_id",
        "epoch",
        "size",
        "(epoch * source_size + position + size) / target as finish",
    )
    ranked = with_global_rank(
        materialize(entries), struct("finish", "epoch", "doc_id"), weight="size"
    )
    with_offsets = ranked.withColumn("start", (col("rank") - 1).cast("long"))
    return with_offsets.filter(col("start") + col("size") <= budget).select(
        "doc_id", "epoch", "start"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Sample whole documents (``doc_id``, ``text``, ``source``) according to ``weights`` (``source``, ``weight``).

    The budget is ``budget_ratio`` times the total ``size``, which defaults to the word count. A document is sampled
    at most ``max_epochs`` times and only repeats after a full pass over its source. The result depends on ``seed``
    but not on partitioning; ties in finish time are broken by epoch, then by smallest id.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, nor are null
    or empty texts, which have size 0. Long documents are never truncated. Rows with the same id are treated as one
    document.
    """
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs a budget that isn't negative and at least one epoch."
        )
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    row_sizes = select_texts(
        docs, expr(_QUEUE_KEY_EXPR), coalesce(size.cast("long"), lit(0)).alias("size")
    )
    row_sizes = row_sizes.select("doc_id", struct("size", "queue").alias("row"))
    doc_sizes = (
        row_sizes.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )
    doc_sizes, metrics = materialize_observed(doc_sizes, size=F.sum("size"))
    budget = budget_ratio * (metrics["size"] or 0)

    weights = (
        weights.filter("weight > 0")
        .groupBy(expr(_QUEUE_KEY_EXPR))
        .agg(expr("double(max(weight)) as weight"))
    )
    queues = (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "queue", "left")
    )
    targets = broadcast_if_small(
        _allocate_budget(
            materialize(queues.fillna({"weight": 0.0})), budget, max_epochs
        )
    )

    order = _interleave_sources(doc_sizes, targets, budget, max_epochs, seed)
    copy_counts = order.groupBy("doc_id").agg(count("*").alias("copies"))
    documents = (
        join_hot_keys(doc_sizes, targets, ["queue"])
        .join(copy_counts, "doc_id", "left")
        .fillna({"copies": 0})
    )
    return Mix(
        documents.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies as taken",
            "copies",
        ),
        order,
    )
