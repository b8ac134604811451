"""Read and sample a corpus, and apply the per-document decisions produced by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from repocensus.operators.skew import broadcast_if_small
from repocensus.sources.tables import spread_if_small, table_path
from repocensus.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The position of an id in a bitmap stored as one 64-bit mask per block of ids.
_BLOCK_AND_BIT = (
    "shiftright(doc_id, 6) as block",
    "shiftleft(1L, int(doc_id & 63)) as bit",
)


def read(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = True
) -> DataFrame:
    """Read the named table from a data directory. See ``spread_if_small`` for ``spread``."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return spread_if_small(df, path) if spread else df


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` from rows with a non-null id, replacing null text with ''."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.filter("doc_id is not null").select(
        col("doc_id").cast("long"), text, *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Assignments are stable as the corpus grows."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def draw(key: str, seed: int = 0) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from the key and seed."""
    return pmod(xxhash64(key, lit(seed)), lit(1 << 52)) / (1 << 52)


def sample(df: DataFrame, key: str, limit: int, count: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` of approximately ``count`` rows by hashing their unique ``key``.

    Pre-filters to slightly more than ``limit`` rows. Otherwise every task would send that many rows to a single task.
    """
    candidates = df.filter(draw(key, seed) * count < 1.25 * limit + 50)
    return candidates.orderBy(draw(key, seed), key).limit(limit)


def take(docs: DataFrame, decisions: DataFrame, copies: Column) -> DataFrame:
    """Return each document, with all its columns, ``copies`` times, where ``copies`` is evaluated on ``decisions``.

    Rows that share an id are deduplicated, keeping the one that sorts first as a string. Only those rows are grouped,
    so text is otherwise not shuffled if the measured size of the decisions allows a broadcast. Decisions are encoded
    as one bitmap per copy, which works for any ids and needs up to 64 times fewer rows when they are dense.
    """
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    selected = (
        decisions.groupBy("doc_id")
        .agg(F.max(copies.cast("int")).alias("copies"))
        .filter("copies > 0")
    )
    selected = selected.join(rows.groupBy("doc_id").count(), "doc_id").selectExpr(
        *_BLOCK_AND_BIT,
        "count > 1 as is_repeated",
        "explode(sequence(1, copies)) as copy",
    )
    bitmap = materialize(
        selected.groupBy("block", "is_repeated", "copy").agg(
            bit_or("bit").alias("mask")
        )
    )
    keyed_rows = rows.selectExpr("*", *_BLOCK_AND_BIT)
    unique_rows, duplicate_rows = (
        keyed_rows.join(broadcast_if_small(bitmap.filter(condition)), "block").filter(
            "(mask & bit) != 0"
        )
        for condition in ("not is_repeated", "is_repeated")
    )
    deduplicated = duplicate_rows.groupBy("doc_id", "copy").agg(
        expr("min_by(row, string(row)) as row")
    )
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")
