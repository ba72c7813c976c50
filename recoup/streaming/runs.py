"""Incremental sessionization of events into runs, with updates for late-arriving data."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, unix_date

from recoup.functions.dates import timestamp_to_date
from recoup.sinks.store import Release
from recoup.streaming.changes import ChangeLog, RetractableTable
from recoup.workspace import stage

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


@dataclass(frozen=True)
class RunTracker:
    """Maintains a table of each account's runs (sessions) and a table of their underlying events.

    Attributes:
        runs: The stored runs.
        events: The stored events, partitioned by day.
        start: Column holding a run's start date or timestamp.
        end: Column holding a run's end date or timestamp.
        gap: Maximum gap between consecutive events in a run, in days or as a ``timedelta``.
        least_events: Minimum number of events for a run to be stored.
    """

    runs: RetractableTable
    events: ChangeLog
    start: str
    end: str
    gap: int | timedelta
    least_events: int

    def numbered(self, intervals: DataFrame) -> DataFrame:
        """Assign a per-account ``run`` number to each interval. Intervals must not overlap."""
        window = Window.partitionBy("origin_id").orderBy(self.start)
        is_new_run = col(self.start) > lag(self.end).over(window) + lit(self.gap)
        flagged = intervals.withColumn("run", is_new_run)
        return flagged.withColumn("run", count_if("run").over(window))

    def take_in(
        self,
        release: Release,
        new_events: DataFrame,
        event_time_col: str,
        detect_runs: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Append new events and recompute the affected runs.

        On either side of a new event, an affected run continues either as a stored run or for fewer
        than ``least_events`` events. This bounds the daily event partitions that must be read.

        Args:
            new_events: The incoming events, each with an ``origin_id``.
            event_time_col: Column holding the event date or timestamp.
            detect_runs: Function that computes runs from a DataFrame of events.
        """
        new_events = stage(self.events.fold(new_events), "arrived")
        is_first_batch = self.events.table not in release
        self.events.add(release, new_events)
        if is_first_batch:
            self.runs.revise(release, old=None, new=detect_runs(new_events))
            return

        spans = new_events.groupBy("origin_id").agg(
            (F.min(event_time_col) - lit(self.gap)).alias("span_from"),
            (F.max(event_time_col) + lit(self.gap)).alias("span_to"),
        )
        spans = stage(spans, "spans")
        accounts = spans.select("origin_id")
        affected_runs = stage(
            self._touching(spans, self.runs.look_up(release, accounts)), "touched-runs"
        )
        events = self.events.look_up(
            release, accounts, self._days_to_read(release, spans, affected_runs)
        )
        self.runs.revise(
            release, affected_runs, self._touching(spans, detect_runs(events))
        )

    def _touching(self, spans: DataFrame, runs: DataFrame) -> DataFrame:
        overlaps = (col(self.end) >= col("span_from")) & (
            col(self.start) <= col("span_to")
        )
        return runs.join(spans, "origin_id").filter(overlaps).select(*runs.columns)

    def _days_to_read(
        self, release: Release, spans: DataFrame, affected_runs: DataFrame
    ) -> list[str]:
        padding = lit(self.gap * self.least_events)
        intervals = affected_runs.select(self.start, self.end).union(
            spans.select(col("span_from") - padding, col("span_to") + padding)
        )
        first_day, last_day = (
            unix_date(timestamp_to_date(name)) + _EPOCH_ORDINAL
            for name in intervals.columns
        )
        # Safe to collect: there is at most one row per calendar day.
        day_ranges = intervals.groupBy(first_day).agg(F.max(last_day)).collect()
        return [
            day
            for day in release.partitions(self.events.table)
            if any(
                low <= date.fromisoformat(day).toordinal() <= high
                for low, high in day_ranges
            )
        ]
