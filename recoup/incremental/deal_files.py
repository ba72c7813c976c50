"""Incrementally load the deal ledger. A re-saved workbook replaces its previous version."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace

from recoup.functions.dates import month_start
from recoup.ledgers.deals import LINE_COLUMNS, deal_lines
from recoup.operators.frames import union_by_name
from recoup.operators.joins import skew_join
from recoup.operators.winners import top_row_per_key
from recoup.sinks.store import Release, Snapshot, collect_partition_keys
from recoup.vocabulary import RESAVED_FILE_MARK
from recoup.workspace import stage

FILES_TABLE = "ingested_files"
LINES_TABLE = "deal_lines"

_VERSION_KEY = ["file_name", "saved_at"]


def file_versions(deal_rows: DataFrame) -> DataFrame:
    """Return one row per deal workbook with its ledger name and save timestamps."""
    ledger_name = regexp_replace(
        "file_name", rf"{re.escape(RESAVED_FILE_MARK)}\.xlsx\z", ".xlsx"
    )
    versions = deal_rows.groupBy("file_name").agg(
        F.min("saved_at").alias("first_saved_at"), F.max("saved_at").alias("saved_at")
    )
    return versions.select(
        ledger_name.alias("ledger_name"), *_VERSION_KEY, "first_saved_at"
    )


def ingest_files(release: Release, versions: DataFrame, deal_rows: DataFrame) -> None:
    """Merge the given file versions, whose rows are in ``deal_rows``, into the stored ledger.

    Previously ingested versions are skipped. Lines are partitioned by the month their file was
    saved, so only partitions with added or superseded files are rewritten.
    """
    ingested = release.read(FILES_TABLE, schema=versions.schema)
    release.append(
        FILES_TABLE,
        versions.join(ingested, _VERSION_KEY, "left_anti").select(*ingested.columns),
    )
    changes = stage(
        _diff_latest_versions(ingested, release.read(FILES_TABLE)), "deal-files"
    )
    affected_months = collect_partition_keys(changes, month_start("saved_at"))

    new_versions = changes.filter(col("change") > 0).select(
        "ledger_name", *_VERSION_KEY
    )
    superseded_versions = changes.filter(col("change") < 0)
    saved_at_range = [
        versions.agg(bound).scalar()
        for bound in (F.min("first_saved_at"), F.max("saved_at"))
    ]
    lines = deal_lines(
        deal_rows.filter(col("saved_at").between(*saved_at_range))
    ).select(*LINE_COLUMNS)
    new_lines = skew_join(lines, new_versions, ["file_name"], spread_by=["row_no"])
    existing_lines = release.read(LINES_TABLE, affected_months, new_lines.schema)
    unchanged_lines = skew_join(
        existing_lines,
        superseded_versions,
        ["file_name"],
        "left_anti",
        spread_by=["row_no"],
    )
    release.replace_partitions(
        LINES_TABLE,
        union_by_name(unchanged_lines, new_lines),
        month_start("saved_at"),
        affected_months,
    )


def _diff_latest_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return versions that became the latest for their ledger (+1) or were superseded (-1)."""
    latest_versions = [
        top_row_per_key(files, ["ledger_name"], ["saved_at", "file_name"]).withColumn(
            "change", lit(change)
        )
        for files, change in ((before, -1), (after, 1))
    ]
    net_changes = (
        union_by_name(*latest_versions)
        .groupBy("ledger_name", *_VERSION_KEY)
        .agg(F.sum("change").alias("change"))
    )
    return net_changes.filter(col("change") != 0)


def read_stored_ledger(snapshot: Snapshot) -> DataFrame:
    """Read the deal lines from the latest version of each ledger."""
    return snapshot.read(LINES_TABLE).select("ledger_name", *LINE_COLUMNS)
