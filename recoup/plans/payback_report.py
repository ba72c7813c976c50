"""Payback report job: publish the report for one as-of date, or backfill a date range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recoup.ledgers.books import Books
from recoup.reports.lines import sum_line_amounts
from recoup.reports.payback import (
    build_historical_reports,
    build_payback_report,
    to_display_format,
    from_display_format,
)
from recoup.sinks.store import Release, Store

PAYBACK_TABLE = "payback"
PAST_REPORTS_TABLE = "payback_by_day"


def publish_payback_report(
    release: Release, books: Books, as_of: date, file_format: str = "parquet"
) -> DataFrame:
    """Add the report to a release in display format and return the rows read back from storage."""
    release.replace(
        PAYBACK_TABLE,
        to_display_format(build_payback_report(books, as_of)),
        file_format,
    )
    return from_display_format(release.read(PAYBACK_TABLE))


def backfill_payback_reports(
    store: Store, books: Books, start_date: date, end_date: date, rebuild: bool = False
) -> DataFrame:
    """Store and return a report for each as-of date from ``start_date`` through ``end_date``.

    Existing partitions are skipped, so rerunning an interrupted backfill resumes it. With
    ``rebuild``, they are overwritten. Partitions outside the range are never modified.
    """
    dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    if not dates:
        raise ValueError(
            f"the first as-of day {start_date} lies after the last, {end_date}"
        )
    existing_partitions = (
        set() if rebuild else set(store.current().partitions(PAST_REPORTS_TABLE))
    )
    if pending := [day for day in dates if str(day) not in existing_partitions]:
        reports = build_historical_reports(
            sum_line_amounts(books), books.table("line_spend"), pending[0], pending[-1]
        )
        num_partitions = min(len(pending), store.spark.sparkContext.defaultParallelism)
        partitioned_df = reports.filter(col("as_of").isin(pending)).repartition(
            num_partitions, "as_of"
        )
        with store.release() as release:
            release.replace_partitions(
                PAST_REPORTS_TABLE, partitioned_df, col("as_of"), map(str, pending)
            )
    return store.current().read(PAST_REPORTS_TABLE, map(str, dates))
