"""A Parquet table with key-based updates, for clusters without a transactional table format."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, struct

from repocensus import storage
from repocensus.operators.skew import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    fits_broadcast,
    join_hot_keys,
)


def _parse_write_version(write_name: str) -> int:
    return int(write_name.partition("-")[0])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of versioned writes: a full snapshot followed by deltas that replace rows by key.

    A write becomes visible only once its commit marker exists, so an interrupted job leaves the table unchanged.
    Updates write only the changed rows. After ``max_changes`` deltas, the table is compacted into a new snapshot.
    Superseded writes are retained for another ``max_changes`` commits for in-flight readers. This instance then
    deletes the ones it created; writes from earlier runs must be cleaned up by the directory's owner.
    Commit markers are stored in ``_commits`` under consecutive version numbers and must not be deleted, because
    versions are looked up by number rather than listed.

    Keys need not be unique but must not be null. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    max_changes: int = 16
    _current: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )
    # Maps each write created by this instance to the version that superseded it, or None if still active.
    _own: dict[str, int | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        return bool(self._writes())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later updates do not affect the result."""
        writes = self._writes()
        if not writes:
            return self._scan([]).drop("_write", "_deleted")
        snapshot, *deltas = writes
        df = self._scan([snapshot])
        if deltas:
            delta_df = self._scan(deltas)
            last_writes_df = delta_df.groupBy(*self.key).agg(
                F.max("_write").alias("_write")
            )
            if self._is_large():
                last_writes_df = broadcast_if_small(last_writes_df)
            if len(deltas) > 1:
                delta_df = join_hot_keys(
                    delta_df, last_writes_df, [*self.key, "_write"], "left_semi"
                )
            df = join_hot_keys(df, last_writes_df, self.key, "left_anti").unionByName(
                delta_df.filter("not _deleted")
            )
        return df.drop("_write", "_deleted")

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and return the rows as stored."""
        return self._commit(df.withColumn("_deleted", lit(False)), "whole")

    def replace(self, df: DataFrame, deleting: DataFrame | None = None) -> DataFrame:
        """Atomically delete the stored rows for all keys in ``df`` or ``deleting`` and insert ``df``.

        Returns the inserted rows as stored.
        """
        writes = self._writes()
        if not writes:
            return self.overwrite(df)
        if len(writes) > self.max_changes:
            self.overwrite(self.read())
        delta_df = df.withColumn("_deleted", lit(False))
        if deleting is not None:
            tombstones_df = deleting.select(*self.key, lit(True).alias("_deleted"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._commit(delta_df, "change")

    def newer_than_stored(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Return rows that have a new key or are strictly newer, by ``order_cols``, than the key's stored rows."""
        if not self.exists():
            return df
        stored_df = self.read()
        keys_df = df.select(*self.key)
        if self._is_large() and fits_broadcast(keys_df):
            stored_df = stored_df.join(broadcast(keys_df), list(self.key), "left_semi")
        stored_df = stored_df.groupBy(*self.key).agg(
            F.max(struct(*order_cols)).alias("_stored")
        )
        is_newer = isnull("_stored") | (struct(*order_cols) > col("_stored"))
        return (
            join_hot_keys(df, stored_df, self.key, "left")
            .filter(is_newer)
            .drop("_stored")
        )

    def upsert(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Upsert and return the rows that are newer than the stored ones. Expects one version per key in ``df``."""
        return self.replace(self.newer_than_stored(df, order_cols))

    def _is_large(self) -> bool:
        """Check whether the table is large enough that avoiding a shuffle justifies sizing the other join side."""
        return (
            sum(
                storage.size_in_bytes(self.spark, self._folder(w))
                for w in self._writes()
            )
            > MAX_BROADCAST_BYTES
        )

    def _folder(self, write_name: str) -> str:
        return storage.literal(f"{self.path}/{write_name}")

    def _committed(self, number: int) -> str | None:
        markers = storage.glob_descending(
            self.spark, f"{storage.literal(self.path)}/_commits/{number}/*"
        )
        return next((marker.rpartition("/")[2] for marker in markers), None)

    def _writes(self) -> list[str]:
        """Return the names of the active writes: the latest snapshot followed by its deltas."""
        current = self._current
        if not current and self._committed(0):
            upper_bound = 1
            while self._committed(upper_bound):
                upper_bound *= 2
            version = bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2,
                key=lambda number: not self._committed(number),
            )
            while not (current and current[0].endswith("-whole")):
                version -= 1
                current.insert(0, self._committed(version))
        while current and (
            write_name := self._committed(_parse_write_version(current[-1]) + 1)
        ):
            current[:] = (
                [write_name]
                if write_name.endswith("-whole")
                else [*current, write_name]
            )
        return current.copy()

    def _scan(self, writes: list[str]) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, _write bigint"
        if not writes:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, writes))

    def _commit(self, df: DataFrame, kind: str) -> DataFrame:
        writes = self._writes()
        version = _parse_write_version(writes[-1]) + 1 if writes else 0
        write_name = f"{version:010d}-{uuid.uuid4().hex}-{kind}"
        df.withColumn("_write", lit(version).cast("bigint")).write.parquet(
            f"{self.path}/{write_name}"
        )
        storage.touch(self.spark, f"{self.path}/_commits/{version}/{write_name}")
        self._retire_own_writes(version, supersede=kind == "whole")
        self._own[write_name] = None
        return (
            self._scan([write_name]).filter("not _deleted").drop("_write", "_deleted")
        )

    def _retire_own_writes(self, number: int, supersede: bool) -> None:
        for write_name, superseded_by in list(self._own.items()):
            if superseded_by is None and supersede:
                self._own[write_name] = number
            elif (
                superseded_by is not None and number - superseded_by >= self.max_changes
            ):
                storage.remove(self.spark, f"{self.path}/{write_name}")
                del self._own[write_name]
