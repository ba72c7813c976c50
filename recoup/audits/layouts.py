"""Validate the headers of manually maintained sheets before a pipeline run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, size, struct, when

from recoup.functions.columns import sum_counts, matching_tags
from recoup.operators.frames import union_by_name
from recoup.sources.feeds import DEALS, DISPATCH, NOVEL, Feed


def extract_sheet_layouts(deal_rows: DataFrame, topup_rows: DataFrame) -> DataFrame:
    """Return the resolved and missing headers for each sheet that a ledger reads."""
    return union_by_name(
        _resolve_sheet_headers(deal_rows, DEALS),
        _resolve_sheet_headers(topup_rows, NOVEL, DISPATCH),
    )


def _resolve_sheet_headers(rows: DataFrame, *feeds: Feed) -> DataFrame:
    sources = matching_tags({feed.name: feed.owns_row() for feed in feeds})
    header_structs = [
        when(
            col("source") == feed.name,
            struct(
                feed.header("date").alias("date_header"),
                feed.header("amount").alias("amount_header"),
                feed.missing_columns().alias("missing"),
            ),
        )
        for feed in feeds
    ]
    sheets = (
        rows.withColumn("source", explode(sources))
        .groupBy("source", "file_name", "sheet_index", "headers")
        .agg(count("*").alias("row_count"))
    )
    return sheets.withColumn("found", coalesce(*header_structs)).select(
        *sheets.columns, "found.*"
    )


def filter_incomplete_sheets(sheets: DataFrame) -> DataFrame:
    """Return sheets that are missing a required header."""
    return sheets.filter(size("missing") > 0)


def summarize_layouts(sheets: DataFrame) -> DataFrame:
    """Count sheets and rows by source and header layout."""
    header_columns = ["date_header", "amount_header", "missing"]
    return (
        sheets.groupBy("source", "headers", *header_columns)
        .agg(
            count("*").alias("sheet_count"), sum_counts("row_count").alias("row_count")
        )
        .select("source", "headers", "sheet_count", "row_count", *header_columns)
    )
