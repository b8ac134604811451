"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

1. Compute a signature for each text in one pass, keeping one representative per distinct shingle set.
2. Bucket signatures by ``HammingIndex`` key. Every pair within the index radius shares at least one bucket.
3. Within each bucket, link signatures within the radius to form candidate clusters.
4. Within each cluster, verify those pairs against the full shingle sets and compute connected components.

Texts are only reread for documents in a candidate cluster. Buckets and clusters can be arbitrarily large, and no
step materializes all of their pairs (see ``linking``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, expr, xxhash64

from repocensus.llm import arrays, shards
from repocensus.llm.corpus import select_texts
from repocensus.llm.linking import find_spanning_links
from repocensus.llm.minhash import HammingIndex, hashed_shingles, numbered_shingles
from repocensus.operators.graph import find_connected_components
from repocensus.operators.skew import broadcast_if_small, join_hot_keys
from repocensus.workers import map_batches
from repocensus.workspace import materialize, materialize_observed

KEYS_PER_SHARD = 1_000_000
SIGNATURES_PER_SLICE = 2_000
SHINGLES_PER_SLICE = 500_000
# Fixed overhead added to each document's shingle count to cap the number of short documents per slice.
_DOCUMENT_WEIGHT = 250


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, index: HammingIndex
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        shingles, offsets = hashed_shingles(batch["text"], width)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                "signature": [
                    signature.tobytes() for signature in index.sign(shingles, offsets)
                ],
            }
        )


def _mark_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    is_repeat = ~arrays.mark_run_starts(keys[order])
    masks = np.empty((2, len(keys)), bool)
    masks[0, order], masks[1, order] = (
        is_repeat | np.append(is_repeat[1:], False),
        is_repeat,
    )
    return masks[0], masks[1]


def _partition_keys(
    batches: Iterator[pa.RecordBatch], index: HammingIndex, shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Shard one occurrence of each key per batch by key. Flag repeats as shared and shard them by id to avoid skew.

    Input order must be deterministic so that a retried task partitions every key the same way.
    """
    step = max(1, KEYS_PER_SHARD // (index.chunks * len(index.blanks)))
    for rows in (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        keys = index.keys(index.read(rows["signature"]))
        ids = np.repeat(rows["id"].to_numpy(), keys.shape[1])
        keys = keys.ravel()
        is_shared, is_repeat = _mark_duplicates(keys)
        yield shards.pack(
            shards.of(np.where(is_repeat, ids, keys), shard_count),
            key=keys,
            id=ids,
            is_shared=is_shared,
        )


def _find_shared_keys(rows: pa.Table) -> pa.Table:
    keys, ids, is_shared = shards.unpack(rows, "key", "id", "is_shared")
    is_shared = is_shared | _mark_duplicates(keys)[0]
    return pa.table({"group": keys[is_shared], "id": ids[is_shared]})


def find_hamming_links(
    signatures: DataFrame, count: int, index: HammingIndex
) -> DataFrame:
    """Return links that connect every pair of signatures within the index radius, directly or transitively.

    ``signatures`` has ``id`` and ``signature`` columns, and ``count`` is its approximate row count.
    """
    shard_count = shards.count(
        signatures.sparkSession,
        count * index.chunks * len(index.blanks) / KEYS_PER_SHARD,
    )
    sorted_signatures = signatures.select("id", "signature").sortWithinPartitions("id")
    sharded_keys = map_batches(
        sorted_signatures,
        partial(_partition_keys, index=index, shard_count=shard_count),
        "shard int, key array<long>, id array<long>, is_shared array<boolean>",
    )
    members = materialize(
        shards.apply(
            sharded_keys, shard_count, _find_shared_keys, "group long, id long"
        )
    )
    buckets = members.groupBy("group").agg(
        F.count("*").alias("weight"),
        F.min("id").alias("pivot"),
        bit_xor(xxhash64("id")).alias("checksum"),
    )
    # Near-duplicates share most of their keys, so deduplicate buckets that have the same members.
    buckets = buckets.groupBy("weight", "pivot", "checksum").agg(
        F.min("group").alias("group")
    )

    def build_matcher(rows: pa.Table) -> Callable:
        return partial(index.is_near, index.read(rows["signature"]))

    payloads = signatures.selectExpr("id", "1 as weight", "signature")
    return find_spanning_links(
        members, buckets, payloads, build_matcher, SIGNATURES_PER_SLICE
    )


def _similarity_matcher(
    rows: pa.Table, width: int, threshold: Fraction, index: HammingIndex
) -> Callable:
    signatures = index.read(rows["signature"])
    shingles, offsets = numbered_shingles(rows["text"].combine_chunks(), width)
    sizes = np.diff(offsets)
    in_query = np.zeros(shingles.max(initial=0) + 1, bool)

    def match_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = index.is_near(signatures, row, candidates)
        if len(neighbours := candidates[is_match]):
            query_shingles = shingles[offsets[row] : offsets[row + 1]]
            in_query[query_shingles] = True
            cumulative_hits = arrays.sizes_to_offsets(
                in_query[
                    shingles[
                        arrays.concat_ranges(offsets[neighbours], sizes[neighbours])
                    ]
                ]
            )
            in_query[query_shingles] = False
            overlap = np.diff(
                cumulative_hits[arrays.sizes_to_offsets(sizes[neighbours])]
            )
            is_match[is_match] = (
                overlap * threshold.denominator
                >= (sizes[row] + sizes[neighbours] - overlap) * threshold.numerator
            )
        return is_match

    return match_candidates


def _verify_candidate_links(
    docs: DataFrame, representatives: DataFrame, clusters: DataFrame, matcher: Callable
) -> DataFrame:
    members = clusters.selectExpr(
        "group", "explode(array(node, group)) as id"
    ).distinct()
    members = materialize(
        members.join(representatives, "id").withColumn(
            "weight", col("n_shingles") + _DOCUMENT_WEIGHT
        )
    )
    groups = members.groupBy("group").agg(
        F.sum("weight").alias("weight"), F.min("id").alias("pivot")
    )
    candidate_docs = docs.toDF("id", "text").join(
        broadcast_if_small(members.select("id")), "id", "left_semi"
    )
    payloads = candidate_docs.join(members.select("id", "weight", "signature"), "id")
    return find_spanning_links(
        members.select("group", "id"), groups, payloads, matcher, SHINGLES_PER_SLICE
    )


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``. The
    threshold is inclusive, and pairs below it are never linked directly. A threshold below 0.8 needs an ``index``
    with a larger radius relative to its length, i.e. a smaller ``chunk_size`` or more ``errors``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words yields
    one shingle, long texts are not truncated, and null or blank texts are never linked. Rows with the same id are
    treated as copies of one document and are all returned.
    """
    if shingle_words < 1 or not 1 - index.radius / index.length < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must lie within the radius of the index."
        )
    docs = select_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    signatures = materialize(
        map_batches(
            docs, partial(_compute_signatures, width=shingle_words, index=index), schema
        )
    )
    representatives = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(expr("min(doc_id) id"))
    )
    representatives, metrics = materialize_observed(representatives, sets=F.count("*"))

    clusters = find_connected_components(
        materialize(find_hamming_links(representatives, metrics["sets"], index))
    )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    matcher = partial(
        _similarity_matcher, width=shingle_words, threshold=exact_threshold, index=index
    )
    components = find_connected_components(
        materialize(_verify_candidate_links(docs, representatives, clusters, matcher))
    )

    digest_components = representatives.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select("digest", "id", "group")
    component_id = coalesce("group", "id", "doc_id")
    return join_hot_keys(
        signatures.drop("signature"), digest_components, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )
