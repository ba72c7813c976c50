"""Cost and revenue of dispatched orders by channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, when

from recoup.functions.cells import cell_amount, cell_text, cell_by_header
from recoup.functions.columns import sum_counts
from recoup.functions.dates import month_start
from recoup.functions.money import safe_divide, sum_money
from recoup.ledgers.topups import dispatch_topups
from recoup.operators.frames import values_to_df, union_by_name
from recoup.vocabulary import CHANNEL_HEADER, COST_HEADER


def calculate_channel_payback(topup_rows: DataFrame) -> DataFrame:
    """Roll up orders, revenue, cost and payback by channel and month, by channel, and overall.

    The ratio uses only orders with both revenue and cost, so a missing cost cannot inflate it.
    """
    orders = dispatch_topups(
        topup_rows,
        cell_text(cell_by_header(CHANNEL_HEADER)).alias("channel"),
        cell_amount(cell_by_header(COST_HEADER)).alias("cost"),
    )
    monthly = orders.groupBy("channel", month_start("date").alias("month")).agg(
        count("*").alias("order_count"),
        sum_money("amount").alias("revenue"),
        sum_money("cost").alias("cost"),
        sum_money("amount", where=isnotnull("cost")).alias("matched_revenue"),
        sum_money("cost", where=isnotnull("amount")).alias("matched_cost"),
    )
    level = col("level")
    return (
        union_by_name(
            monthly.withColumn("level", explode(lit(["month", "channel", "all"]))),
            values_to_df(topup_rows.sparkSession, "level", ["all"]),
        )
        .groupBy(
            "level",
            when(level != "all", col("channel")).alias("channel"),
            when(level == "month", col("month")).alias("month"),
        )
        .agg(
            sum_counts("order_count").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            sum_money("cost").alias("cost"),
            safe_divide(F.sum("matched_revenue"), F.sum("matched_cost")).alias(
                "payback_ratio"
            ),
        )
    )
