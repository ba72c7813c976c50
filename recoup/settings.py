"""Reporting dates and the business rules that determine which rows a report includes."""

from dataclasses import dataclass
from datetime import date, timedelta

from recoup.vocabulary import UPGRADE_NOTICE_TITLE


def as_of_day(run_date: date, lag: int = 1) -> date:
    """Return the last business date reported by a run on ``run_date``."""
    if lag < 0:
        raise ValueError(f"lag must not be negative, got {lag}")
    return run_date - timedelta(days=lag)


# Ledger dates before the portfolio's first year are data entry errors.
PORTFOLIO_START = date(2018, 1, 1)
# From this date, the database replaces the archived exports as the source of truth for ad revenue.
REPORTING_START = date(2018, 9, 1)
# The library never reads the system clock. The run date defaults to the 11 March 2019 close.
RUN_DATE = date(2019, 3, 11)
AS_OF = as_of_day(RUN_DATE)


@dataclass(frozen=True)
class Rules:
    """Business rules for the reports. The defaults reproduce the figures business users expect.

    Attributes:
        cohort_token: Substring that a roster label must contain to belong to the reported cohort.
        upgrade_title: Title of the notice that announces the upgrade to a service account.
        ad_start: First date for which ad revenue is read from the database.
        every_label: Use all matching labels in a roster sheet, not only the last introduced.
        missing_slot_as_zero: Include revenue from days on which only one ad slot reported.
        every_history_file: Include all archived ad exports, not only the first by name.
        month_to_date: Define "this month" as the first of the month through the as-of date,
            instead of matching the month number in any year.
    """

    cohort_token: str = "18"
    upgrade_title: str = UPGRADE_NOTICE_TITLE
    ad_start: date = REPORTING_START
    every_label: bool = False
    missing_slot_as_zero: bool = False
    every_history_file: bool = False
    month_to_date: bool = False


STANDARD_RULES = Rules()
CORRECTED_RULES = Rules(
    every_label=True,
    missing_slot_as_zero=True,
    every_history_file=True,
    month_to_date=True,
)
