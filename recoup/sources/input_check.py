"""Validate that a run's input contains the files, sheets and headers that the reports expect.

Reports cannot distinguish a renamed sheet from a day without revenue, so these checks flag it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from recoup import vocabulary as words
from recoup.functions.columns import (
    first_matching_tag,
    sum_counts,
    matching_tags,
    lookup_value,
)
from recoup.operators.frames import values_to_df, union_by_name
from recoup.sources import feeds
from recoup.sources.feeds import Feed

INPUT_PROBLEMS_TABLE = "input_problems"

# Required headers per feed. Each tuple lists alternatives, at least one of which must be present.
_HANDLE = (words.HANDLE_HEADER,)
_DATE = (words.DATE_HEADER,)
_REQUIRED_HEADERS = {
    feeds.DEALS.name: [
        (words.NAME_HEADER,),
        _HANDLE,
        (words.AMOUNT_HEADER,),
        (words.DATE_HEADER, words.ISSUE_DATE_HEADER),
    ],
    feeds.ROSTER.name: [(words.LABEL_HEADER,), _HANDLE],
    feeds.SUPPLEMENT.name: [_HANDLE, _DATE],
    feeds.HISTORY.name: [_DATE, (words.AD_TITLES["total_income"],)],
    feeds.DISPATCH.name: [_DATE, (words.DISPATCH_AMOUNT_HEADER,)],
    feeds.NOVEL.name: [_DATE, (words.NICKNAME_HEADER,), _HANDLE],
}


class MissingInputError(LookupError):
    """Raised when an expected workbook or sheet is missing."""


def check_inputs(
    outcomes_df: DataFrame,
    required_feeds: Sequence[Feed],
    file_filters: Mapping[str, Column],
) -> DataFrame:
    """Return a validation status per file and ``role``, plus a row for each role with no file.

    Args:
        outcomes_df: The result of ``workbooks.file_outcomes`` for a scan.
        required_feeds: The feeds to validate; a role is a feed's name.
        file_filters: Predicates on ``file_path``, keyed by feed name.
    """

    def case_by_role(build_expr) -> Column:
        return coalesce(
            *[
                when(col("role") == feed.name, build_expr(feed))
                for feed in required_feeds
            ]
        )

    file_roles_df = outcomes_df.withColumn("role", explode(matching_tags(file_filters)))
    all_roles_df = values_to_df(outcomes_df.sparkSession, "role", file_filters)
    unmatched_df = all_roles_df.join(
        file_roles_df.select("role").distinct(), "role", "left_anti"
    )
    sheets_df = union_by_name(file_roles_df, unmatched_df).select(
        "role", "file_path", "error", inline_outer("sheets")
    )
    expected = case_by_role(_is_expected)
    missing = when(col("expected"), case_by_role(_missing_headers))
    file_stats_df = (
        sheets_df.withColumn("expected", expected)
        .withColumn("missing", missing)
        .groupBy("role", "file_path", "error")
        .agg(
            count_if("expected").alias("sheet_count"),
            count_if(size("missing") > 0).alias("incomplete_sheets"),
            sum_counts("row_count", where=col("expected")).alias("row_count"),
            sort_array(array_distinct(flatten(collect_set("missing")))).alias(
                "missing"
            ),
        )
    )

    path_patterns = {
        feed.name: f"{feed.folder}/*{feed.file_token}*" for feed in required_feeds
    }
    sheet_names = {
        feed.name: " or ".join(feed.sheets.names + feed.sheets.tokens)
        for feed in required_feeds
    }
    checks = {
        "no_file": (isnull("file_path"), lookup_value("role", path_patterns)),
        "unreadable": (isnotnull("error"), col("error")),
        "no_sheet": (col("sheet_count") == 0, lookup_value("role", sheet_names)),
        "missing_header": (col("incomplete_sheets") > 0, array_join("missing", ", ")),
        "no_rows": (col("row_count") == 0, lit("no row below the headers")),
    }
    status = first_matching_tag(
        {name: condition for name, (condition, _) in checks.items()}, "ok"
    )
    problem = coalesce(*[when(*check) for check in checks.values()])
    return file_stats_df.withColumns({"status": status, "problem": problem}).select(
        "role",
        "file_path",
        "status",
        "sheet_count",
        "incomplete_sheets",
        "row_count",
        "problem",
    )


def filter_problems(validation_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation. ``problem`` names what is missing or unreadable."""
    return validation_df.filter(col("status") != "ok")


def is_absent() -> Column:
    """Return whether a row's status indicates a missing file or sheet."""
    return col("status").isin("no_file", "no_sheet")


def _is_expected(feed: Feed) -> Column:
    if feed is feeds.NOVEL:
        return feed.sheets.selected() & feed.header("amount").isNotNull()
    return feed.sheets.selected()


def _missing_headers(feed: Feed) -> Column:
    return matching_tags(
        {
            " or ".join(names): ~arrays_overlap("headers", lit(list(names)))
            for names in _REQUIRED_HEADERS[feed.name]
        }
    )
