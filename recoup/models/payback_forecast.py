"""Forecast the break-even date of each business line.

A line's revenue comes from earners: accounts, or channels for dispatched orders. Revenue is
projected weekly from three rates: decay (retained earners earning less), churn (earners becoming
inactive) and revenue from new earners. Each week is allocated to days using the line's day-of-week
seasonality. All rates are estimated from the last eight weeks.
"""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    datediff,
    desc,
    exp,
    expm1,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from recoup.functions.columns import first_matching_tag, lookup_value
from recoup.functions.money import safe_divide, sum_money
from recoup.reports.lines import (
    LINE_NUMBERS,
    sum_amounts_with_batches,
    spend_with_subtotals,
    with_subtotals,
)
from recoup.reports.trends import cumulative_revenue
from recoup.workspace import stage

_WEEKS = 9
_LEVEL_WEEKS = 3
# Weekly loss rates below this are treated as zero, because the geometric sum would lose precision.
_MIN_LOSS_RATE = 1e-9
# Z-score per scenario: shifts level, retention and new-earner revenue by this many standard errors.
_SCENARIOS = {"earliest_on": 1.28, "expected_on": 0.0, "latest_on": -1.28}


def forecast_payback(
    entries: DataFrame, line_spend: DataFrame, as_of: date
) -> DataFrame:
    """Forecast each line's earliest, expected and latest break-even dates.

    A date is null if break-even is not reached by ``date.max``. For a line that has already paid
    back, all three are its actual break-even date.
    """
    week = least(floor(datediff(lit(as_of), "date") / 7), lit(_WEEKS)).alias("week")
    earner_key = concat_ws(":", "line", "earner").alias("earner")
    earnings = stage(
        sum_amounts_with_batches(entries.filter(col("date") <= as_of), earner_key),
        "earners",
    )
    weekly = earnings.groupBy("line", "earner", week).agg(
        F.sum("amount").alias("revenue")
    )
    daily = earnings.groupBy("line", "date").agg(F.sum("amount").alias("revenue"))
    daily = (
        with_subtotals(daily)
        .groupBy("line", "date")
        .agg(sum_money("revenue").alias("revenue"))
    )

    is_paid_back = (col("spend") > 0) & (col("cumulative") >= col("spend"))
    recent_week_totals = [
        sum_money("revenue", where=week == age) for age in range(_LEVEL_WEEKS)
    ]
    weekday_totals = [
        sum_money("revenue", where=(week < _WEEKS) & (F.weekday("date") == day))
        for day in range(7)
    ]
    line_stats = (
        spend_with_subtotals(line_spend)
        .join(cumulative_revenue(daily, as_of), "line", "left")
        .groupBy("line", "spend")
        .agg(
            sum_money("revenue").alias("earned"),
            array(*recent_week_totals).alias("last_weeks"),
            F.min(when(is_paid_back, col("date"))).alias("paid_back_on"),
            array(
                *[safe_divide(total, sum(weekday_totals)) for total in weekday_totals]
            ).alias("weekday_shares"),
        )
        .join(_estimate_weekly_rates(weekly), "line", "left")
    )
    return _project_break_even_dates(line_stats, as_of)


def _estimate_weekly_rates(weekly: DataFrame) -> DataFrame:
    """Estimate decay, churn, new-earner revenue and week-over-week volatility for each line.

    Week 0 is the most recent. The oldest bucket holds all earlier history and is only used to
    distinguish existing earners from new ones.
    """
    earner_window = Window.partitionBy("line", "earner").orderBy(desc("week"))
    earner_weeks = weekly.filter(col("revenue") > 0).select(
        "line",
        "week",
        "revenue",
        (lag("week").over(earner_window) - col("week")).alias("weeks_since"),
        lag("revenue").over(earner_window).alias("then"),
    )
    is_retained = col("weeks_since") == 1
    weekly_totals = (
        with_subtotals(earner_weeks)
        .groupBy("line", "week")
        .agg(
            sum_money("revenue").alias("everyone"),
            sum_money("revenue", where=isnotnull("weeks_since")).alias("not_new"),
            sum_money("revenue", where=is_retained).alias("continued"),
            sum_money("then", where=is_retained).alias("continued_before"),
        )
    )
    prior_week_window = Window.partitionBy("line").orderBy("week").rangeBetween(1, 1)
    transitions = weekly_totals.withColumn(
        "before", F.sum("everyone").over(prior_week_window)
    ).filter((col("week") < _WEEKS - 1) & isnotnull("before"))
    log_growth = log(safe_divide("everyone", "before"))
    new_revenue = col("everyone") - col("not_new")
    return transitions.groupBy("line").agg(
        safe_divide(F.sum("continued"), F.sum("continued_before")).alias("kept"),
        safe_divide(F.sum("not_new"), F.sum("before")).alias("retention"),
        avg(new_revenue).cast("double").alias("weekly_newcomers"),
        coalesce(stddev_samp(new_revenue), lit(0.0)).alias("newcomer_spread"),
        coalesce(stddev_samp(log_growth), lit(0.0)).alias("spread"),
        count("*").alias("steps"),
    )


def _scenario_rates(z_score: float) -> tuple[Column, Column]:
    """Return weekly retention and new-earner revenue, shifted by ``z_score`` standard errors."""
    shift = z_score / sqrt("steps")
    retention = least(col("retention") * exp(shift * col("spread")), lit(1.0))
    new_revenue = greatest(
        col("weekly_newcomers") + shift * col("newcomer_spread"), lit(0.0)
    )
    return retention, new_revenue


def _projected_revenue(
    revenue: Column, retention: Column, new_revenue: Column, weeks: Column
) -> Column:
    """Project weekly revenue ``weeks`` ahead, including earners acquired during that period."""
    retained_fraction = F.pow(retention, weeks)
    geometric_sum = coalesce(safe_divide(1 - retained_fraction, 1 - retention), weeks)
    return revenue * retained_fraction + new_revenue * geometric_sum


def _cumulative_projected_revenue(
    revenue: Column, retention: Column, new_revenue: Column, weeks: Column
) -> Column:
    """Return the closed-form sum of ``_projected_revenue`` from week 1 through ``weeks``."""
    loss_rate = 1 - retention
    geometric_sum = coalesce(
        safe_divide(-expm1(weeks * log(retention)) * retention, loss_rate), lit(0.0)
    )
    no_loss_total = revenue * weeks + new_revenue * weeks * (weeks + 1) / 2
    return when(loss_rate < _MIN_LOSS_RATE, no_loss_total).otherwise(
        revenue * geometric_sum
        + new_revenue * safe_divide(weeks - geometric_sum, loss_rate)
    )


def _find_break_even_date(scenario_params: Column, as_of: date) -> Column:
    """Find the first date on which cumulative projected revenue covers the outstanding spend.

    ``scenario_params`` is a (level, retention, newcomers) struct. Binary search finds the last week
    before break-even, and only the following week is split into days.
    """
    params = [scenario_params[name] for name in ("level", "retention", "newcomers")]
    max_days = (date.max - as_of).days
    outstanding = col("outstanding")
    step_sizes = [
        1 << power for power in reversed(range((max_days // 7 + 1).bit_length()))
    ]
    weekdays = [(as_of + timedelta(day)).weekday() for day in range(1, 7)]
    cumulative_shares = accumulate(
        col("weekday_shares")[weekday] for weekday in weekdays
    )

    def advance_search(weeks: Column, step: Column) -> Column:
        below_break_even = (
            _cumulative_projected_revenue(*params, weeks + step) < outstanding
        )
        return when(below_break_even, weeks + step).otherwise(weeks)

    def resolve_date(weeks: Column) -> Column:
        shortfall = outstanding - _cumulative_projected_revenue(*params, weeks)
        revenue = _projected_revenue(*params, weeks + 1)
        candidate_days = [
            when(revenue * s >= shortfall, day)
            for day, s in enumerate(cumulative_shares, start=1)
        ]
        days_ahead = weeks * 7 + coalesce(*candidate_days, lit(7))
        return when(
            isnotnull(shortfall) & (days_ahead <= max_days),
            date_add(lit(as_of), days_ahead),
        )

    return aggregate(lit(step_sizes), lit(0), advance_search, resolve_date)


def _project_break_even_dates(line_stats: DataFrame, as_of: date) -> DataFrame:
    """Project each line's break-even date under every scenario.

    Retention is capped at 1, so growth comes only from new earners. The starting level is the mean
    of recent weeks' revenue, each projected to the current week, to dampen a single outlier week.
    """
    recent_week_totals = col("last_weeks")
    level_estimates = [
        _projected_revenue(recent_week_totals[age], *_scenario_rates(0), lit(age))
        for age in range(_LEVEL_WEEKS)
    ]
    # The tolerance prevents rounding error from adding a day when revenue exactly equals spend.
    outstanding = when(col("spend") > 0, (col("spend") - col("earned")) * (1 - 1e-12))

    def build_scenario_params(z_score: float) -> Column:
        level = col("level") * exp(z_score * col("spread"))
        fields = zip(
            (level, *_scenario_rates(z_score)), ("level", "retention", "newcomers")
        )
        return struct(*[value.alias(name) for value, name in fields])

    status = first_matching_tag(
        {
            "no_spend": col("spend") <= 0,
            "paid_back": isnotnull("paid_back_on"),
            "on_course": isnotnull("expected_on"),
        },
        otherwise="out_of_reach",
    )
    return (
        line_stats.withColumns(
            {"level": sum(level_estimates) / _LEVEL_WEEKS, "outstanding": outstanding}
        )
        .withColumns(
            {
                scenario: build_scenario_params(z_score)
                for scenario, z_score in _SCENARIOS.items()
            }
        )
        .withColumns(
            {
                scenario: _find_break_even_date(col(scenario), as_of)
                for scenario in _SCENARIOS
            }
        )
        .select(
            lookup_value("line", LINE_NUMBERS).alias("line_no"),
            "line",
            "spend",
            "earned",
            col("last_weeks")[0].alias("last_week"),
            (1 - col("kept")).alias("weekly_decay"),
            (1 - safe_divide("retention", "kept")).alias("weekly_churn"),
            "weekly_newcomers",
            status.alias("status"),
            *[
                coalesce("paid_back_on", scenario).alias(scenario)
                for scenario in _SCENARIOS
            ],
        )
    )
