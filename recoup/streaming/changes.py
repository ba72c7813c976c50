"""Append-only change logs, which keep a batch's cost proportional to its changes.

A log holds partial results, such as each batch's latest records or sums. Reducing them by key gives
the current rows. The same reduction periodically compacts old folders to limit their number.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from recoup.functions.dates import timestamp_to_date
from recoup.operators.frames import no_rows, union_by_name
from recoup.operators.joins import skew_join
from recoup.sinks.store import Release, Snapshot, collect_partition_keys

_MIN_BUCKETS = 16
_SIGN = "_sign"


@dataclass(frozen=True)
class ChangeLog:
    """An append-only table of changes and the function that reduces them to current rows.

    Attributes:
        table: Table name in the store.
        fold: Reduces rows to one per key, preserving the columns. Applying it incrementally must
            give the same result as applying it to all rows at once.
        by_day: Date or timestamp column used for daily partitioning.
        by_hash: Column used for hash partitioning, as an alternative to ``by_day``.
    """

    table: str
    fold: Callable[[DataFrame], DataFrame]
    by_day: str | None = None
    by_hash: str | None = None

    def add(self, release: Release, changes: DataFrame) -> None:
        """Append changes. Existing rows are read only when compaction is due."""
        partition = self._partition(release)

        def compact(rows: DataFrame) -> DataFrame:
            if partition is None:
                return self.fold(rows)
            rebalanced = (
                self.fold(rows)
                .withColumn("_folder", partition)
                .hint("rebalance", "_folder")
            )
            return rebalanced.drop("_folder")

        release.append(self.table, compact(changes), partition, compact)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all current rows."""
        return self.fold(snapshot.read(self.table))

    def look_up(
        self,
        snapshot: Snapshot,
        keys: DataFrame,
        partitions: Iterable[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows that match ``keys``, semi-joining on all its columns.

        Reads only ``partitions``, which defaults to the partitions containing the keys. If the
        table does not exist yet, returns an empty DataFrame with the schema of ``like``.
        """
        if self.table not in snapshot:
            return no_rows(snapshot.spark, like.schema)
        if partitions is None:
            partitions = collect_partition_keys(keys, self._partition(snapshot))
        stored = snapshot.read(self.table, partitions)
        if snapshot.folders(self.table, partitions):
            stored = skew_join(
                stored,
                keys.distinct(),
                keys.columns,
                "left_semi",
                spread_by=stored.columns,
            ).select(*stored.columns)
        return self.fold(stored)

    def _partition(self, snapshot: Snapshot) -> Column | None:
        if self.by_hash is None:
            return timestamp_to_date(self.by_day) if self.by_day else None
        # The first batch fixes the bucket count, because a key must always hash to the same bucket.
        num_buckets = max(snapshot.spark.sparkContext.defaultParallelism, _MIN_BUCKETS)
        return pmod(
            xxhash64(self.by_hash), snapshot.notes.setdefault("buckets", num_buckets)
        )


class RetractableTable:
    """A table of distinct rows, stored as a log of insertions (+1) and retractions (-1)."""

    def __init__(self, table: str, by_hash: str):
        self._log = ChangeLog(table, _net_changes, by_hash=by_hash)

    def revise(self, release: Release, old: DataFrame | None, new: DataFrame) -> None:
        """Retract the stored rows ``old`` and insert ``new``. Rows in both are not rewritten."""
        retractions = [] if old is None else [_with_sign(old, -1)]
        self._log.add(release, union_by_name(_with_sign(new, 1), *retractions))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all current rows."""
        return self._log.read(snapshot).drop(_SIGN)

    def look_up(
        self, snapshot: Snapshot, keys: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows that match ``keys``. See ``ChangeLog.look_up``."""
        signed_template = None if like is None else _with_sign(like, 1)
        return self._log.look_up(snapshot, keys, like=signed_template).drop(_SIGN)


def _with_sign(rows: DataFrame, sign: int) -> DataFrame:
    return rows.withColumn(_SIGN, lit(sign))


def _net_changes(rows: DataFrame) -> DataFrame:
    net = rows.groupBy(*rows.drop(_SIGN).columns).agg(F.sum(_SIGN).alias(_SIGN))
    return net.filter(col(_SIGN) != 0)
