"""Shared helpers for incremental tables: load windows and upserts into monthly partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from recoup.functions.columns import sum_counts
from recoup.functions.dates import timestamp_to_date
from recoup.operators.frames import union_by_name
from recoup.operators.joins import fits_broadcast
from recoup.sinks.store import Release, Store, collect_partition_keys
from recoup.workspace import staging_scope

# Small enough for the checksum of any table to fit into 64 bits.
_CHECKSUM_MODULUS = 2**16


@dataclass(frozen=True)
class LoadWindow:
    """A half-open range of arrival dates, ``[start, end)``. Either side may be unbounded."""

    start: date | None = None
    end: date | None = None

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"

    def holds(self, arrival_column: str) -> Column:
        """Return a predicate matching rows whose arrival time falls within this window."""
        day = timestamp_to_date(arrival_column)
        on_or_after_start = day >= self.start if self.start else lit(True)
        return on_or_after_start & (day < self.end) if self.end else on_or_after_start


def build_load_windows(boundaries: Sequence[date]) -> list[LoadWindow]:
    """Build consecutive load windows split at the given dates, unbounded at both outer ends."""
    return [
        LoadWindow(start, end)
        for start, end in pairwise([None, *sorted(boundaries), None])
    ]


def apply_loads(
    store: Store,
    loads: Sequence[LoadWindow],
    df: DataFrame,
    arrival_column: str,
    merge: Callable[[Release, DataFrame], object],
) -> None:
    """Merge and checkpoint each load of ``df`` in one release, so restarts skip completed loads.

    Files can arrive long after they were saved, so a load is reprocessed if its checksum has
    changed or its window has no end date. This is safe because every merge in this package is
    idempotent.
    """
    for load, checksum in zip(loads, _compute_checksums(loads, df, arrival_column)):
        applied_checksums = store.current().notes.get("load_checksums", {})
        if load.end is None or applied_checksums.get(str(load)) != checksum:
            with staging_scope(store.spark), store.release() as release:
                merge(release, df.filter(load.holds(arrival_column)))
                release.notes["loads"] = sorted({*applied_checksums, str(load)})
                release.notes["load_checksums"] = applied_checksums | {
                    str(load): checksum
                }


def _compute_checksums(
    loads: Sequence[LoadWindow], df: DataFrame, arrival_column: str
) -> Sequence[int]:
    """Checksum each load's arrival times in one pass. Adding a row always increases the sum."""
    row_hash = pmod(xxhash64(arrival_column), _CHECKSUM_MODULUS) + 1
    return df.agg(
        *[sum_counts(row_hash, where=load.holds(arrival_column)) for load in loads]
    ).first()


def upsert(
    release: Release,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    combine: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Upsert changes into a table and return the partitions that were rewritten.

    ``combine`` reduces existing and new rows, which share a schema, to one row per key. Only the
    affected partitions are read or written. If the changes are small enough to broadcast, the
    unchanged rows in those partitions are copied without a shuffle.
    """
    affected_partitions = collect_partition_keys(changes, partition_expr)
    existing = release.read(table, affected_partitions, changes.schema)
    changed_keys = changes.select(struct(*keys).alias("_changed"))
    if release.folders(table, affected_partitions) and fits_broadcast(changes):
        join_condition = struct(*keys) == col("_changed")
        matched = existing.join(broadcast(changed_keys), join_condition, "left_semi")
        unchanged = existing.join(broadcast(changed_keys), join_condition, "left_anti")
        merged = union_by_name(unchanged, combine(union_by_name(matched, changes)))
    else:
        merged = combine(union_by_name(existing, changes))
    release.replace_partitions(table, merged, partition_expr, affected_partitions)
    return affected_partitions
