"""Streaming updates for the top-up lines of the payback report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from recoup.ledgers.topups import build_topup_entries
from recoup.reports.lines import TOPUP_LINES, sum_amounts_with_batches
from recoup.reports.payback import build_payback_lines
from recoup.sinks.store import Release, Store
from recoup.streaming.batches import write_stream_to_store

SUMS_TABLE = "topup_sums"
REPORT_TABLE = "topup_payback"


def maintain_topup_payback(
    topup_rows: DataFrame, line_spend: DataFrame, store: Store, as_of: date
) -> DataStreamWriter:
    """Refresh the novel and dispatch lines on every micro-batch from daily totals per line.

    A report stored for a different as-of date is refreshed immediately, before any data arrives.
    """
    if store.current().notes.get("as_of") not in (None, str(as_of)):
        with store.release() as release:
            _publish_report(release, line_spend, as_of)

    def refresh_report(release: Release, daily_totals: DataFrame) -> None:
        release.replace(SUMS_TABLE, daily_totals)
        _publish_report(release, line_spend, as_of)

    amounts = sum_amounts_with_batches(build_topup_entries(topup_rows))
    return write_stream_to_store(amounts, store, refresh_report).outputMode("complete")


def _publish_report(release: Release, line_spend: DataFrame, as_of: date) -> None:
    report = build_payback_lines(release.read(SUMS_TABLE), line_spend, as_of)
    release.replace(
        REPORT_TABLE, report.filter(col("line").isin(*TOPUP_LINES)).coalesce(1)
    )
    release.notes["as_of"] = str(as_of)
