"""Internal rate of return (IRR) of each ad account on its allocated spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count_if,
    datediff,
    exp,
    lit,
    log,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from recoup.analytics.accounts import with_allocated_spend

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-14


def compute_rates_of_return(daily_df: DataFrame, line_spend: DataFrame) -> DataFrame:
    """Compute each account's IRR as a daily growth factor.

    ``daily_df`` has one row per account and day, so the date range bounds each cash flow array.
    The spend is treated as paid on the day before the first cash flow.
    """
    has_revenue = col("revenue") > 0
    cash_flow = struct("date", col("revenue").cast("double").alias("amount"))
    accounts = daily_df.groupBy("origin_id").agg(
        F.sum("followers_gained").alias("followers_gained"),
        F.min(when(has_revenue, col("date"))).alias("first_day"),
        count_if(has_revenue).alias("flow_days"),
        sort_array(collect_list(when(has_revenue, cash_flow))).alias("flows"),
    )
    normalized_flows = transform(
        "flows",
        lambda flow: struct(
            (datediff(flow["date"], "first_day") + 1).alias("age"),
            log(flow["amount"] / col("allocated_spend")).alias("log_share"),
        ),
    )
    return (
        with_allocated_spend(accounts, daily_df, line_spend)
        .filter((col("allocated_spend") > 0) & (col("flow_days") > 0))
        .withColumn("flows", normalized_flows)
        .select(
            "origin_id",
            "allocated_spend",
            "first_day",
            "flow_days",
            exp(_solve_irr(col("flows"))).alias("daily_factor"),
        )
    )


def _solve_irr(flows: Column) -> Column:
    """Solve for the continuous rate at which the discounted, spend-normalized flows sum to 1.

    Uses Newton's method on the log of the sum, which is convex and decreasing in the rate. The
    initial guess is the highest break-even rate of any single flow, so the iterates increase
    monotonically towards the root and no term can overflow.
    """

    def make_state(rate: Column, step: Column) -> Column:
        return struct(rate.alias("rate"), step.alias("step"))

    def make_sums(value: Column, age_weighted: Column) -> Column:
        return struct(value.alias("value"), age_weighted.alias("aged"))

    def iterate(state: Column, _: Column) -> Column:
        def add_discounted_flow(acc: Column, flow: Column) -> Column:
            discounted = exp(flow["log_share"] - state["rate"] * flow["age"])
            return make_sums(
                acc["value"] + discounted, acc["aged"] + discounted * flow["age"]
            )

        def apply_step(acc: Column) -> Column:
            step = log(acc["value"]) * acc["value"] / acc["aged"]
            return make_state(state["rate"] + step, step)

        next_state = aggregate(
            flows, make_sums(lit(0.0), lit(0.0)), add_discounted_flow, apply_step
        )
        return when(state["step"] < _CONVERGENCE_TOLERANCE, state).otherwise(next_state)

    def get_converged_rate(state: Column) -> Column:
        error = raise_error(
            f"a rate of return did not settle in {_MAX_ITERATIONS} steps"
        )
        return when(state["step"] >= _CONVERGENCE_TOLERANCE, error).otherwise(
            state["rate"]
        )

    initial_rate = array_max(
        transform(flows, lambda flow: flow["log_share"] / flow["age"])
    )
    iterations = sequence(lit(1), lit(_MAX_ITERATIONS))
    return aggregate(
        iterations, make_state(initial_rate, lit(1.0)), iterate, get_converged_rate
    )
