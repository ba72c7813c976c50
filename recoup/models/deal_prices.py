"""Multiplicative model of deal prices.

A price is a base price times one factor each for placement, handle, advertiser and recency. The
model is stored as tables because it has one row per handle and per advertiser.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    when,
)

from recoup.functions.columns import deterministic_sum
from recoup.functions.text import tidy_handle
from recoup.ledgers.deals import LINE_KEY
from recoup.operators.frames import with_pushdown_barrier
from recoup.operators.joins import skew_join
from recoup.sinks.store import Release, Snapshot
from recoup.workspace import stage

# L2 penalty per factor, in fitting order. Each level's effect shrinks toward zero as if it had this
# many extra deals at the expected price, which prevents overfitting on rare levels.
_L2_PENALTIES = {"placement": 1.0, "handle": 0.3, "advertiser": 5.0, "period": 5.0}
_RECENT_DAYS = 45


def train(release: Release, deals: DataFrame, cutoff: date) -> None:
    """Fit the model on paid deals dated before ``cutoff`` and store it in the release."""
    release.notes["recent_from"] = str(cutoff - timedelta(_RECENT_DAYS))
    levels = _factor_levels(release)
    group_totals = stage(
        _filter_training_deals(deals, cutoff)
        .withColumns(levels)
        .groupBy(*levels)
        .agg(
            count("*").alias("deals"),
            deterministic_sum(log("amount")).alias("log_total"),
        ),
        "price-cells",
    )
    release.notes["log_base"] = group_totals.agg(
        deterministic_sum("log_total") / F.sum("deals")
    ).first()[0]

    fitted = group_totals.withColumn(
        "log_price", lit(release.notes["log_base"]).cast("double")
    )
    residual_sum = deterministic_sum(col("log_total") - col("deals") * col("log_price"))
    for factor, penalty in _L2_PENALTIES.items():
        effects = fitted.groupBy(f"{factor}_level").agg(
            (residual_sum / (F.sum("deals") + penalty)).alias("effect")
        )
        release.replace(f"{factor}_effects", effects)
        fitted = _add_factor_effect(release, factor, fitted, list(levels))


def predict(model: Snapshot, deals: DataFrame) -> DataFrame:
    """Add ``predicted_amount`` to deals using a stored model. Unseen levels have no effect."""
    log_base = lit(model.notes["log_base"]).cast("double")
    predictions = deals.withColumns({**_factor_levels(model), "log_price": log_base})
    for factor in _L2_PENALTIES:
        predictions = _add_factor_effect(model, factor, predictions, LINE_KEY)
    return predictions.select(
        *deals.columns, exp("log_price").alias("predicted_amount")
    )


def errors(predictions: DataFrame, deals: DataFrame, cutoff: date) -> DataFrame:
    """Compute the mean absolute log error of the model and of a training-median baseline."""
    median = (
        _filter_training_deals(deals, cutoff)
        .agg(percentile_approx("amount", 0.5))
        .scalar()
    )
    return predictions.filter(col("amount") > 0).agg(
        count("*").alias("deal_count"),
        avg(F.abs(log("predicted_amount") - log("amount"))).alias("model_error"),
        avg(F.abs(log(median) - log("amount"))).alias("baseline_error"),
    )


def _filter_training_deals(deals: DataFrame, cutoff: date) -> DataFrame:
    parsed = with_pushdown_barrier(deals, "date", "amount")
    return parsed.filter((col("amount") > 0) & (col("date") < cutoff))


def _factor_levels(model: Snapshot) -> dict[str, Column]:
    """Return the level expression for each factor. Missing values form their own level."""
    is_recent = col("date") >= date.fromisoformat(model.notes["recent_from"])
    levels = {
        "placement": col("placement"),
        "handle": tidy_handle("account_id"),
        "advertiser": col("advertiser"),
        "period": when(is_recent, "recent"),
    }
    return {f"{name}_level": coalesce(level, lit("")) for name, level in levels.items()}


def _add_factor_effect(
    model: Snapshot, factor: str, df: DataFrame, row_key: list[str]
) -> DataFrame:
    effects = model.read(f"{factor}_effects")
    joined = skew_join(df, effects, [f"{factor}_level"], "left", spread_by=row_key)
    log_price = col("log_price") + coalesce("effect", lit(0.0))
    return joined.withColumn("log_price", log_price).drop("effect")
