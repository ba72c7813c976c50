"""Monetary unit sampling, which gives each unit of reported revenue equal selection probability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit

from recoup.functions.money import money
from recoup.ledgers.deals import LINE_KEY, STATEMENT_ORDER
from recoup.operators.running import add_running_columns, assign_range_blocks


def sample_monetary_units(deals: DataFrame, interval: int, start: int) -> DataFrame:
    """Select deals where the running total reaches a sampling point, ``start + n * interval``.

    Sampling is deterministic, so the same ledger always produces the same sample.
    """
    if not 0 < start <= interval:
        raise ValueError(
            f"start must lie within the first interval of {interval}, got {start}"
        )

    def count_sample_points(total: Column) -> Column:
        return call_function("div", total + (interval - start), lit(interval))

    lines = deals.filter(col("amount") > 0).select(
        *LINE_KEY, "account_id", "date", "amount"
    )
    blocks = assign_range_blocks(lines, STATEMENT_ORDER)
    with_totals = add_running_columns(
        blocks, [], STATEMENT_ORDER, totals={"through": col("amount")}
    )
    running_total = money("through")
    hits = count_sample_points(running_total) - count_sample_points(
        running_total - col("amount")
    )
    return with_totals.select(
        *lines.columns, running_total.alias("cumulative_amount"), hits.alias("hits")
    ).filter(col("hits") > 0)
