"""Deal ledger analytics: statements, pricing, advertiser retention and reach."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from recoup.functions.columns import sum_counts
from recoup.functions.dates import month_start, months_apart
from recoup.functions.money import money_or_zero, safe_divide, sum_money
from recoup.ledgers.deals import LINE_KEY, STATEMENT_ORDER
from recoup.operators.frames import (
    build_date_spine,
    with_pushdown_barrier,
    union_by_name,
)
from recoup.operators.joins import as_of_join
from recoup.operators.quantiles import exact_quantiles
from recoup.operators.running import add_running_columns, assign_range_blocks
from recoup.settings import PORTFOLIO_START

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def build_statements(reported_deals: DataFrame) -> DataFrame:
    """Number each handle's deals in order and add running and month-to-date balances."""
    lines = reported_deals.select(*STATEMENT_ORDER, "amount", "upgrade_date")
    blocks = assign_range_blocks(lines, STATEMENT_ORDER).withColumn(
        "month", month_start("date")
    )
    sort_keys = STATEMENT_ORDER[1:]
    entries = add_running_columns(
        add_running_columns(
            blocks,
            ["account_id", "month"],
            sort_keys,
            totals={"month_balance": col("amount")},
        ),
        ["account_id"],
        sort_keys,
        totals={"entry_no": lit(1), "balance": col("amount")},
        previous={"previous_date": col("date")},
    )
    return entries.select(
        "account_id",
        "entry_no",
        *LINE_KEY,
        "date",
        "amount",
        money_or_zero("balance").alias("balance"),
        money_or_zero("month_balance").alias("month_balance"),
        datediff("date", coalesce("previous_date", "upgrade_date")).alias(
            "days_since_previous"
        ),
    )


def build_rate_cards(deals: DataFrame, as_of: date) -> DataFrame:
    """Return the range, exact quartiles and latest price of paid deals by handle and placement."""
    group_keys = ["account_id", "placement"]
    prices = (
        with_pushdown_barrier(deals, "date", "amount")
        .filter(col("account_id").isNotNull() & (col("amount") > 0))
        .groupBy(*group_keys, "amount")
        .agg(
            count("*").alias("deal_count"),
            F.max(when(col("date") <= as_of, col("date"))).alias("last_paid"),
        )
    )
    latest = F.max(when(col("last_paid").isNotNull(), struct("last_paid", "amount")))
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    rate_cards = exact_quantiles(
        prices,
        group_keys,
        "amount",
        "deal_count",
        quartiles,
        sum_counts("deal_count").alias("deal_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        latest["amount"].alias("latest_amount"),
    )
    return rate_cards.select(
        *group_keys,
        "deal_count",
        "min_amount",
        *quartiles,
        "max_amount",
        "latest_amount",
    )


def calculate_prices_per_follower(
    deals: DataFrame, current_followers: DataFrame, directory: DataFrame
) -> DataFrame:
    """As-of join dated deals to their handle's follower count and add the price per thousand."""
    audience = (
        current_followers.filter(col("total_followers").isNotNull())
        .join(directory.filter(col("account_id").isNotNull()), "origin_id")
        .groupBy("account_id", "date")
        .agg(F.max("total_followers").alias("total_followers"))
        .withColumn("followers_date", col("date"))
    )
    lines = deals.select(*LINE_KEY, "account_id", "date", "amount")
    lines = with_pushdown_barrier(lines, "date").dropna(subset=["account_id", "date"])
    price = when(
        col("total_followers") > 0, safe_divide(col("amount") * 1000, "total_followers")
    )
    return as_of_join(lines, audience, "account_id", "date", spread_by=LINE_KEY).select(
        *lines.columns,
        "followers_date",
        "total_followers",
        price.alias("price_per_mille"),
    )


def retention(deals: DataFrame, as_of: date) -> DataFrame:
    """Calculate monthly advertiser retention, with cohorts defined by month of first deal."""
    monthly_activity = (
        with_pushdown_barrier(deals, "date")
        .filter(
            col("advertiser").isNotNull() & col("date").between(PORTFOLIO_START, as_of)
        )
        .groupBy("advertiser", month_start("date").alias("month"))
        .agg(sum_money("amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("advertiser"))
        )
    )
    cohorts = monthly_activity.groupBy(
        "cohort_month", months_apart("month", "cohort_month").alias("months_since")
    ).agg(count("*").alias("active_advertisers"), sum_money("revenue").alias("revenue"))
    # Every advertiser is active in its cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_advertisers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_advertisers",
        "cohort_size",
        safe_divide("active_advertisers", "cohort_size").alias("retention"),
        "revenue",
    )


def estimate_rolling_reach(
    deals: DataFrame, start_date: date, end_date: date, period_days: int
) -> DataFrame:
    """Count deals and estimate distinct handles and advertisers over each day's trailing window.

    Deals are scanned once into daily HyperLogLog sketches. Only those are replicated per window.
    """
    distinct_cols = {
        "approx_accounts": "account_id",
        "approx_advertisers": "advertiser",
    }

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    by_day = with_pushdown_barrier(deals, "date").groupBy("date")
    daily = by_day.agg(
        count("*").alias("deal_count"),
        *[build_sketch(column).alias(name) for name, column in distinct_cols.items()],
    )
    window_ends = sequence("date", date_add("date", period_days - 1))
    windows = daily.withColumn("date", explode(window_ends)).filter(
        col("date").between(start_date, end_date)
    )
    return (
        union_by_name(
            windows, build_date_spine(deals.sparkSession, start_date, end_date)
        )
        .groupBy("date")
        .agg(
            sum_counts("deal_count").alias("deal_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ],
        )
    )


def find_heavy_hitter_handles(deals: DataFrame, min_share: float) -> DataFrame:
    """Find handles that account for more than ``min_share`` of all deal lines with a handle.

    Counts are exact: partial aggregation shuffles one count per handle per task, which costs about
    as much as a frequency sketch would.
    """
    line_counts = (
        deals.filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(count("*").alias("approx_lines"))
    )
    return line_counts.withColumn(
        "total_lines", line_counts.agg(F.sum("approx_lines")).scalar()
    ).filter(col("approx_lines") > col("total_lines") * min_share)
