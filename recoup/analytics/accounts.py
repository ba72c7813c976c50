"""Account revenue analytics: monthly totals, rankings and payback on allocated spend."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit, negative, when

from recoup.functions.columns import first_matching_tag, sum_counts
from recoup.functions.dates import month_start
from recoup.functions.money import money, safe_divide, sum_money
from recoup.ledgers.readings import DAY_KEY
from recoup.operators.frames import with_pushdown_barrier, union_by_name
from recoup.operators.running import add_running_columns, assign_range_blocks
from recoup.settings import PORTFOLIO_START
from recoup.workspace import stage

# An account gets the first tier whose threshold exceeds the higher-ranked accounts' revenue share.
_TIER_PERCENTS = {"A": 80, "B": 95}


def calculate_monthly_revenue(
    reported_slots: DataFrame,
    directory: DataFrame,
    novel: DataFrame,
    deals: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate ad, novel and deal revenue by handle and month, up to ``as_of``."""
    month = month_start("date").alias("month")
    in_period = col("date") <= as_of
    ads = (
        reported_slots.filter(in_period)
        .groupBy("origin_id", month)
        .agg(sum_money("income").alias("ad_revenue"))
        .join(directory, "origin_id")
    )
    novel, deals = (
        with_pushdown_barrier(ledger, "date").filter(in_period)
        for ledger in (novel, deals)
    )
    sources = union_by_name(
        ads.select("account_id", "month", "ad_revenue"),
        novel.select("account_id", month, col("amount").alias("novel_revenue")),
        deals.select("account_id", month, col("amount").alias("deal_revenue")),
    )
    revenue_cols = ["ad_revenue", "novel_revenue", "deal_revenue"]
    return (
        sources.filter(col("account_id") != "")
        .groupBy("account_id", "month")
        .agg(*[sum_money(name).alias(name) for name in revenue_cols])
        .withColumn("total_revenue", money(sum(map(col, revenue_cols))))
    )


def rank_monthly_top_earners(monthly: DataFrame, places: int) -> DataFrame:
    """Return each month's top accounts by revenue, with their share and previous month's rank.

    Ranking uses range blocks, so no task sorts a whole month and ``places`` has no upper limit.
    """
    if places < 1:
        raise ValueError(f"places must be at least 1, got {places}")
    sort_keys = [negative("total_revenue"), "account_id"]
    revenue = monthly.select("month", "account_id", "total_revenue")
    revenue = assign_range_blocks(revenue, ["month", *sort_keys])
    ranked = add_running_columns(
        revenue, ["month"], sort_keys, totals={"place": lit(1)}
    )
    ranked = ranked.withColumn("place", col("place").cast("int"))
    top_accounts = ranked.filter(col("place") <= places)
    previous_ranks = ranked.select(
        add_months("month", 1).alias("month"),
        "account_id",
        col("place").alias("previous_place"),
    )
    totals = revenue.groupBy("month").agg(
        sum_money("total_revenue").alias("month_total")
    )
    return (
        top_accounts.join(totals, "month")
        .join(previous_ranks, ["month", "account_id"], "left")
        .select(
            "month",
            "place",
            "account_id",
            "total_revenue",
            safe_divide("total_revenue", "month_total").alias("share"),
            "previous_place",
        )
    )


def calculate_revenue_concentration(monthly: DataFrame) -> DataFrame:
    """Rank handles with positive revenue, highest first, with cumulative share and ABC tier."""
    account_revenue = (
        monthly.groupBy("account_id")
        .agg(sum_money("total_revenue").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    sort_keys = [negative("revenue"), "account_id"]
    blocks = assign_range_blocks(account_revenue, sort_keys)
    ranked = add_running_columns(
        blocks, [], sort_keys, totals={"place": lit(1), "through": col("revenue")}
    )
    total = blocks.agg(sum_money("revenue")).scalar()
    cumulative = money("through")
    preceding_total = cumulative - col("revenue")
    tiers = {
        tier: preceding_total * 100 < total * percent
        for tier, percent in _TIER_PERCENTS.items()
    }
    return ranked.select(
        "account_id",
        "revenue",
        "place",
        cumulative.alias("cumulative_revenue"),
        safe_divide(cumulative, total).alias("cumulative_share"),
        first_matching_tag(tiers, otherwise="C").alias("tier"),
    )


def ad_account_days(ad_totals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate ad revenue and followers gained by account and day; stage the result for reuse."""
    in_period = col("date").between(PORTFOLIO_START, as_of)
    daily = (
        ad_totals.filter(col("origin_id").isNotNull() & in_period)
        .groupBy(*DAY_KEY)
        .agg(
            sum_money("amount").alias("revenue"),
            sum_counts("followers_gained").alias("followers_gained"),
        )
    )
    return stage(daily, "ad-days")


def with_allocated_spend(
    accounts: DataFrame, daily: DataFrame, line_spend: DataFrame
) -> DataFrame:
    """Allocate the ad line's spend to each row in proportion to its ``followers_gained``."""
    spend = line_spend.filter(col("line") == "ads").agg(sum_money("spend")).scalar()
    share = safe_divide(
        "followers_gained", daily.agg(F.sum("followers_gained")).scalar()
    )
    return accounts.withColumn("allocated_spend", coalesce(spend * share, lit(0.0)))


def calculate_ad_payback(daily: DataFrame, line_spend: DataFrame) -> DataFrame:
    """Calculate each ad account's payback ratio and break-even date on its allocated spend."""
    account_window = Window.partitionBy("origin_id")
    running_totals = daily.select(
        *DAY_KEY,
        "revenue",
        F.sum("followers_gained").over(account_window).alias("followers_gained"),
        F.sum("revenue").over(account_window.orderBy("date")).alias("earned"),
    )
    has_spend = col("allocated_spend") > 0
    is_paid_back = has_spend & (col("earned") >= col("allocated_spend"))
    return (
        with_allocated_spend(running_totals, daily, line_spend)
        .groupBy("origin_id", "followers_gained", "allocated_spend")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.min(when(is_paid_back, col("date"))).alias("paid_back_on"),
        )
        .select(
            "origin_id",
            "followers_gained",
            "revenue",
            "allocated_spend",
            when(has_spend, safe_divide("revenue", "allocated_spend")).alias(
                "payback_ratio"
            ),
            "paid_back_on",
        )
    )
