"""Business line definitions, subtotals and revenue entries.

An entry is (line, date, amount) plus the source account or channel (``earner``) and the
``row_count`` and ``null_amounts`` of the underlying ledger rows. All business line reports
aggregate these entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from recoup.functions.columns import sum_counts
from recoup.functions.money import sum_money
from recoup.ledgers.books import Books
from recoup.ledgers.topups import in_first_batch, in_second_batch, build_topup_entries
from recoup.operators.frames import values_to_df, union_by_name

# Row numbers in the payback report. Row 7 is blank in the printed layout.
LINE_NUMBERS = {
    "novel": 1,
    "novel_batch_1": 2,
    "novel_batch_2": 3,
    "ads": 4,
    "idle": 5,
    "placed_total": 6,
    "dispatch": 8,
    "grand_total": 9,
}
# The batches are subsets of the novel line, so subtotals exclude them to avoid double counting.
SUBTOTALS = {
    "placed_total": ("novel", "ads", "idle"),
    "grand_total": ("novel", "ads", "idle", "dispatch"),
}
EARNING_LINES = ("novel", "ads", "dispatch")
TOPUP_LINES = ("novel", "novel_batch_1", "novel_batch_2", "dispatch")
BASE_LINES = tuple(line for line in LINE_NUMBERS if line not in SUBTOTALS)

_REVENUE_INPUTS = (
    "topup_rows",
    "roster_rows",
    "accounts",
    "follower_daily",
    "ad_slot_daily",
    "ad_history",
)


def build_revenue_entries(books: Books) -> DataFrame:
    """Return the revenue entries for the novel, ads and dispatch lines."""
    books.require(*_REVENUE_INPUTS)
    topups = build_topup_entries(books.table("topup_rows")).withColumns(
        {"row_count": lit(1), "null_amounts": isnull("amount").cast("int")}
    )
    ads = books.ad_totals.drop("followers_gained").withColumnRenamed(
        "origin_id", "earner"
    )
    return union_by_name(topups, ads.withColumn("line", lit("ads")))


def sum_amounts_with_batches(entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute partial sums by line, date and ``keys``, repeating novel sums under their batches.

    Also supports streaming DataFrames, keeping only a few state rows per day.
    """
    batch_conditions = {
        "novel_batch_1": in_first_batch(),
        "novel_batch_2": in_second_batch(),
    }
    batch_flags = [
        condition.alias(batch) for batch, condition in batch_conditions.items()
    ]
    sums = entries.groupBy("line", "date", *keys, *batch_flags).agg(
        sum_money("amount").alias("amount")
    )
    return _explode_lines(sums, {batch: col(batch) for batch in batch_conditions}).drop(
        *batch_conditions
    )


def sum_line_amounts(books: Books) -> DataFrame:
    """Compute daily partial sums for every revenue-generating line and batch.

    Top-ups and ads are aggregated separately so that neither blocks the other, and two reports with
    different rules can share one scan of the top-ups.
    """
    books.require(*_REVENUE_INPUTS)
    ads = books.ad_totals.groupBy("date").agg(sum_money("amount").alias("amount"))
    topups = sum_amounts_with_batches(build_topup_entries(books.table("topup_rows")))
    return union_by_name(topups, ads.withColumn("line", lit("ads")))


def with_subtotals(df: DataFrame) -> DataFrame:
    """Duplicate each row for every subtotal that includes its line, ready to aggregate by line."""
    return _explode_lines(
        df,
        {
            subtotal: col("line").isin(*members)
            for subtotal, members in SUBTOTALS.items()
        },
    )


def _explode_lines(df: DataFrame, line_conditions: dict[str, Column]) -> DataFrame:
    extra_lines = [when(condition, line) for line, condition in line_conditions.items()]
    exploded_df = df.withColumn("line", explode(array("line", *extra_lines)))
    return exploded_df.filter(col("line").isNotNull())


def aggregate_daily_revenue(entries: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue by line and date, with undated rows under a null date."""
    return entries.groupBy("line", "date").agg(
        sum_counts("row_count").alias("row_count"),
        sum_counts("null_amounts").alias("null_amounts"),
        sum_money("amount").alias("revenue"),
    )


def spend_by_line(line_spend: DataFrame) -> DataFrame:
    """Return spend for every non-subtotal line, defaulting to zero where none is recorded."""
    recorded_spend = line_spend.filter(col("line").isin(*BASE_LINES))
    return (
        union_by_name(
            recorded_spend, values_to_df(line_spend.sparkSession, "line", BASE_LINES)
        )
        .groupBy("line")
        .agg(sum_money("spend").alias("spend"))
    )


def spend_with_subtotals(line_spend: DataFrame) -> DataFrame:
    """Return spend for every report line, including subtotals."""
    exploded_df = with_subtotals(spend_by_line(line_spend))
    return exploded_df.groupBy("line").agg(sum_money("spend").alias("spend"))
