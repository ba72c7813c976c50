"""Incremental sync of a workbook directory tree into a store of decoded rows.

Files are keyed by path, and changes are detected by save time and size. Rows are partitioned by
the month their file was saved, so new files only append, while a changed or removed file rewrites
the partition that holds its previous version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
)

from recoup.functions.columns import first_matching_tag, count_or_zero, sum_counts
from recoup.functions.dates import timestamp_to_date, month_start
from recoup.operators.frames import union_by_name
from recoup.operators.joins import skew_join
from recoup.sinks.store import Release, Store, collect_partition_keys
from recoup.sources.workbooks import SCANNED_TABLE, UNREADABLE_TABLE, scan_workbooks
from recoup.workspace import stage

FILES_TABLE = "files"

_FILE_VERSION_KEY = ["file_path", "saved_at", "size"]


def sync_workbooks(store: Store, files: DataFrame) -> DataFrame:
    """Sync the store to match ``files``, decoding only new and changed workbooks.

    Rows, file records and the quarantine table are committed in one release, so an interrupted run
    changes nothing. Returns one row per current or removed path with its ``action``, its stored
    cell counts before and after, and whether it is now ``quarantined``.
    """
    defaults = {"cell_count": lit(0).cast("long"), "reason": lit(None).cast("string")}
    listing = stage(files.select(*_FILE_VERSION_KEY).withColumns(defaults), "listing")
    with store.release() as release:
        before = release.read(FILES_TABLE, schema=listing.schema)
        pending_files = stage(
            listing.join(before, _FILE_VERSION_KEY, "left_anti"), "fresh-files"
        )
        _delete_stale_rows(
            release,
            stage(before.join(listing, _FILE_VERSION_KEY, "left_anti"), "stale-files"),
        )
        ingested = _ingest_files(release, files, pending_files)
        release.replace(
            FILES_TABLE,
            union_by_name(
                before.join(listing, _FILE_VERSION_KEY, "left_semi"), ingested
            ),
        )
        after = release.read(FILES_TABLE)
        release.replace(UNREADABLE_TABLE, after.select("file_path", "reason").dropna())
    return _diff_file_records(before, after)


def _delete_stale_rows(release: Release, stale_files: DataFrame) -> None:
    if months := collect_partition_keys(stale_files, month_start("saved_at")):
        stored = release.read(SCANNED_TABLE, months)
        stale_paths = stale_files.select("file_path")
        retained = skew_join(
            stored, stale_paths, ["file_path"], "left_anti", spread_by=["row_no"]
        )
        release.replace_partitions(
            SCANNED_TABLE, retained, month_start("saved_at"), months
        )


def _ingest_files(
    release: Release, files: DataFrame, pending_files: DataFrame
) -> DataFrame:
    """Decode new and changed files, append their rows and return their file records."""
    # Unlike the join, this filter is pushed down to the scan, so files from other days are skipped.
    saved_date = timestamp_to_date("saved_at").cast("string")
    candidates = files.filter(
        saved_date.isin(collect_partition_keys(pending_files, saved_date))
    )
    scanned = stage(
        scan_workbooks(candidates.join(pending_files, "file_path", "left_semi")),
        "decoded",
    )
    release.append(SCANNED_TABLE, scanned, month_start("saved_at"))

    file_stats = scanned.groupBy("file_path").agg(
        sum_counts(array_size(array_compact("cells"))).alias("cell_count"),
        F.max("error").alias("reason"),
    )
    records = pending_files.select(*_FILE_VERSION_KEY).join(
        file_stats, "file_path", "left"
    )
    return records.withColumn("cell_count", count_or_zero("cell_count"))


def _diff_file_records(before: DataFrame, after: DataFrame) -> DataFrame:
    def nest_metadata(records: DataFrame, name: str) -> DataFrame:
        version = struct("saved_at", "size").alias("version")
        return records.select(
            "file_path", struct(version, "cell_count", "reason").alias(name)
        )

    action = first_matching_tag(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "changed": col("old.version") != col("new.version"),
        },
        otherwise="unchanged",
    )
    joined = nest_metadata(before, "old").join(
        nest_metadata(after, "new"), "file_path", "full"
    )
    return joined.select(
        "file_path",
        action.alias("action"),
        count_or_zero("old.cell_count").alias("cells_before"),
        count_or_zero("new.cell_count").alias("cells_after"),
        isnotnull("new.reason").alias("quarantined"),
    )
