"""Roll-forward of each line's reported total between runs, broken down by cause.

A row's arrival date is the date the report first includes it. For a sheet row, this is the date its
file was saved. For an ad row, it is the first date on which its handle is in the roster and its
follower row and both ad slots have been loaded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
)

from recoup.functions.columns import first_matching_tag, sum_counts
from recoup.functions.dates import timestamp_to_date
from recoup.functions.money import WIDE_INTEGER, from_cents, money, sum_money
from recoup.ledgers.books import Books
from recoup.ledgers.readings import DAY_KEY, SLOT_KEY, in_reported_slot
from recoup.ledgers.roster import select_cohort_rows
from recoup.ledgers.topups import dispatch_topups, novel_topups
from recoup.operators.frames import with_pushdown_barrier, union_by_name
from recoup.operators.joins import skew_join
from recoup.vocabulary import BOTTOM_SLOT, INLINE_SLOT

CAUSES = ("on_time", "late", "ahead", "undated", "roster_added")


def roll_forward(books: Books) -> DataFrame:
    """Return opening balance, changes by cause and closing balance per line and arrival date.

    Archived ad exports have no arrival date and count toward every opening balance of the ads line.
    """
    delay_days = datediff("run_date", "date")
    cause = first_matching_tag(
        {
            "roster_added": col("run_date") == col("joined_on"),
            "undated": isnull("date"),
            "on_time": delay_days == 1,
            "late": delay_days > 1,
        },
        otherwise="ahead",
    )
    archived_ads = books.archived_ads.select(col("total_income").alias("amount"))
    ads = union_by_name(_ad_arrivals(books), archived_ads).withColumn(
        "line", lit("ads")
    )
    daily = (
        union_by_name(_topup_arrivals(books.table("topup_rows")), ads)
        .withColumn("cause", cause)
        .groupBy("line", "run_date")
        .agg(
            sum_money("amount").alias("arrived"),
            *[
                sum_money("amount", where=col("cause") == name).alias(name)
                for name in CAUSES
            ],
        )
    )
    # Archived rows have a null run_date, so they sort first and seed the running total.
    closing = money(
        F.sum("arrived").over(Window.partitionBy("line").orderBy("run_date"))
    )
    opening = money(col("closing") - col("arrived")).alias("opening")
    balances = daily.withColumn("closing", closing).filter(isnotnull("run_date"))
    return balances.select("line", "run_date", opening, *CAUSES, "closing")


def _topup_arrivals(topup_rows: DataFrame) -> DataFrame:
    run_date = timestamp_to_date("saved_at").alias("run_date")
    ledgers = [
        build_ledger(topup_rows, run_date).select(
            lit(line).alias("line"), "run_date", "date", "amount"
        )
        for line, build_ledger in (
            ("novel", novel_topups),
            ("dispatch", dispatch_topups),
        )
    ]
    return with_pushdown_barrier(union_by_name(*ledgers), "date", "amount").filter(
        isnotnull("amount")
    )


def _ad_arrivals(books: Books) -> DataFrame:
    """Compute the incremental ad revenue per account and date for each ``run_date``.

    The ledger rows as of a run date are the cross product of the follower, bottom-slot and
    inline-slot readings loaded by then. Their total is derived from running counts and sums of
    those readings, without materializing the cross product.
    """
    joined_on = timestamp_to_date(F.min("saved_at")).alias("joined_on")
    roster_by_handle = select_cohort_rows(
        books.table("roster_rows"), books.rules
    ).groupBy("account_id")
    accounts = skew_join(
        books.directory,
        roster_by_handle.agg(joined_on),
        ["account_id"],
        spread_by=["origin_id"],
    ).select("origin_id", "joined_on")

    slot_readings = (
        books.slot_readings.filter(in_reported_slot() & isnotnull("cents"))
        .groupBy(*SLOT_KEY, "views", "clicks", "cents")
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    readings = union_by_name(books.follower_readings, slot_readings).filter(
        col("date") >= books.rules.ad_start
    )
    readings = readings.select(*SLOT_KEY, "cents", "first_loaded_at")
    readings = skew_join(readings, accounts, ["origin_id"], spread_by=readings.columns)

    is_bottom, is_inline = (
        col("pos_type") == slot for slot in (BOTTOM_SLOT, INLINE_SLOT)
    )
    metrics = {
        "followers": count_if(isnull("pos_type")),
        "bottoms": count_if(is_bottom),
        "inlines": count_if(is_inline),
        "bottom_cents": sum_counts("cents", where=is_bottom),
        "inline_cents": sum_counts("cents", where=is_inline),
    }
    run_date = greatest(timestamp_to_date("first_loaded_at"), "joined_on").alias(
        "run_date"
    )
    cumulative_window = Window.partitionBy(*DAY_KEY).orderBy("run_date")
    per_run = readings.groupBy(*DAY_KEY, "joined_on", run_date).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    running_totals = {
        name: F.sum(name).over(cumulative_window).cast(WIDE_INTEGER) for name in metrics
    }

    follower_row_count, bottom_count, inline_count, bottom_cents, inline_cents = map(
        col, metrics
    )
    totals = {
        "rows": follower_row_count * bottom_count * inline_count,
        "cents": follower_row_count
        * (bottom_cents * inline_count + inline_cents * bottom_count),
    }
    deltas = {
        name: total - lag(total, 1, 0).over(cumulative_window)
        for name, total in totals.items()
    }
    arrivals = (
        per_run.withColumns(running_totals).withColumns(deltas).filter(col("rows") > 0)
    )
    return arrivals.select(
        "run_date", "date", "joined_on", from_cents("cents").alias("amount")
    )
