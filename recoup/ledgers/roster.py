"""The roster: the accounts covered by the reports, based on lists the business teams maintain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from recoup.functions.cells import typed_text
from recoup.functions.columns import matching_tags
from recoup.functions.text import handle
from recoup.operators.joins import skew_join
from recoup.operators.winners import top_row_per_key
from recoup.settings import STANDARD_RULES, Rules
from recoup.sources import feeds

_SHEET_KEY = ["file_name", "sheet_index"]


def select_labelled_rows(roster_rows: DataFrame) -> DataFrame:
    """Select snapshot rows that have a text cohort label and normalize their handles."""
    return (
        roster_rows.filter(feeds.ROSTER.owns_row())
        .select(
            *_SHEET_KEY,
            "row_no",
            "saved_at",
            typed_text("label_cell").alias("label"),
            handle("account_id").alias("account_id"),
        )
        .filter(col("label").isNotNull())
    )


def get_cohort_handles(
    roster_rows: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the distinct handles in the reporting cohort."""
    return select_cohort_rows(roster_rows, rules).select("account_id").distinct()


def select_cohort_rows(
    roster_rows: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Select the rows that assign a handle to the reporting cohort.

    If several labels in a sheet contain the cohort token, only the one whose first occurrence is
    latest is used, unless ``rules.every_label`` is set.
    """
    cohort_rows = select_labelled_rows(roster_rows).filter(
        col("label").contains(rules.cohort_token)
    )
    if not rules.every_label:
        first_occurrences = cohort_rows.groupBy(*_SHEET_KEY, "label").agg(
            F.min("row_no").alias("first_row")
        )
        last_labels = top_row_per_key(first_occurrences, _SHEET_KEY, ["first_row"])
        cohort_rows = skew_join(
            cohort_rows,
            last_labels,
            [*_SHEET_KEY, "label"],
            "left_semi",
            spread_by=["row_no"],
        )
    return cohort_rows.filter(col("account_id").isNotNull())


def get_cohort_members(
    roster_rows: DataFrame, roster: DataFrame, cohorts: Sequence[str]
) -> DataFrame:
    """Return the handles with any label of each cohort, flagged by roster membership."""
    matched_cohorts = matching_tags(
        {cohort: col("label").contains(cohort) for cohort in cohorts}
    )
    members = (
        select_labelled_rows(roster_rows)
        .filter(col("account_id").isNotNull())
        .withColumn("cohort", explode(matched_cohorts))
        .groupBy("cohort", "account_id")
        .agg(
            count_distinct(*_SHEET_KEY).alias("sheet_count"),
            count_distinct("label").alias("label_count"),
        )
    )
    return members.join(
        roster.withColumn("listed", lit(True)), "account_id", "left"
    ).select(*members.columns, col("listed").isNotNull().alias("in_roster"))


def build_account_directory(accounts: DataFrame) -> DataFrame:
    """Build a lookup from each account's database key to the handle and name used in the sheets."""
    return accounts.select(
        col("originid").alias("origin_id"),
        handle("alias").alias("account_id"),
        col("nick_name").alias("account_name"),
    )


def filter_roster_accounts(directory: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the accounts whose handle is in the roster. Migrated accounts share one handle."""
    return skew_join(
        directory, roster, ["account_id"], "left_semi", spread_by=["origin_id"]
    )
