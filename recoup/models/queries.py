"""Query entry points that run the models on a directory of input tables.

Queries that persist a model or evaluation metrics write to ``output_dir``, or to a new scratch
directory if none is given.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recoup.analytics.accounts import ad_account_days
from recoup.ledgers.books import Books
from recoup.ledgers.deals import LINE_KEY
from recoup.models import (
    ad_forecast,
    ad_rates,
    deal_prices,
    dormancy,
    header_roles,
    segments,
)
from recoup.models.decay import fit_decay_curves
from recoup.models.payback_forecast import forecast_payback
from recoup.models.returns import compute_rates_of_return
from recoup.operators.frames import with_pushdown_barrier
from recoup.reports.lines import build_revenue_entries
from recoup.settings import AS_OF
from recoup.sinks.store import open_output_store
from recoup.sources.workbooks import store_scan, workbook_files
from recoup.workspace import stage


def _last_full_month(as_of: date) -> date:
    """Return the first day of the month before ``as_of``, which models use as the holdout month."""
    return (as_of.replace(day=1) - timedelta(1)).replace(day=1)


def ad_rate_index(spark: SparkSession, data_dir: str, passes: int = 10) -> DataFrame:
    """Estimate the ad market's daily price level separately from each account's earning rate."""
    return ad_rates.rate_index(Books.open(spark, data_dir).reported_slots, passes)


def ad_income_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income per view and per click for each ad slot and month."""
    return ad_rates.fit_income_regression(Books.open(spark, data_dir).reported_slots)


def account_rate_of_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each ad account's internal rate of return, which reflects cash flow timing."""
    books = Books.open(spark, data_dir)
    return compute_rates_of_return(
        ad_account_days(books.ad_totals, as_of), books.table("line_spend")
    )


def novel_decay_curves(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a decay curve to each novel account's top-ups and project the next 90 days."""
    return fit_decay_curves(Books.open(spark, data_dir).novel, as_of)


def deal_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train on earlier deals and predict prices for recent ones. Save the model and its errors."""
    deals = Books.open(spark, data_dir).deals
    cutoff = _last_full_month(as_of)
    with open_output_store(spark, output_dir).release() as release:
        deal_prices.train(release, deals, cutoff)
        holdout = with_pushdown_barrier(deals, "date").filter(col("date") >= cutoff)
        predictions = deal_prices.predict(release, holdout)
        columns = [*LINE_KEY, "account_id", "date", "amount", "predicted_amount"]
        release.replace("priced_deals", predictions.select(*columns))
        release.replace(
            "errors", deal_prices.errors(release.read("priced_deals"), deals, cutoff)
        )
    return release.read("priced_deals")


def ad_income_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backtest each account's ad income forecast on the week ending ``as_of``. Save the errors."""
    slots = Books.open(spark, data_dir).reported_slots
    forecasts = ad_forecast.forecast_week(
        slots, as_of - timedelta(ad_forecast.HORIZON_DAYS)
    )
    with open_output_store(spark, output_dir).release() as release:
        release.replace("forecasts", forecasts)
        release.replace("errors", ad_forecast.errors(release.read("forecasts")))
    return release.read("forecasts").drop("baseline")


def account_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 4
) -> DataFrame:
    """Segment accounts by audience size, growth and churn. Save the segment profiles."""
    audience_metrics = segments.audience_figures(
        Books.open(spark, data_dir).current_followers
    )
    with open_output_store(spark, output_dir).release() as release:
        release.replace("accounts", segments.assign_segments(audience_metrics, count))
        release.replace(
            "profiles", segments.summarize_segments(release.read("accounts"))
        )
    return release.read("accounts")


def account_dormancy_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict dormancy risk for the last full month from earlier data. Save weights and ROC AUC."""
    books = Books.open(spark, data_dir)
    holdout_month = _last_full_month(as_of)
    examples = stage(
        dormancy.examples(
            books.deal_days, books.follower_readings, books.directory, holdout_month
        ),
        "dormancy-examples",
    )
    weights = dormancy.fit_logistic_regression(
        examples.filter(col("month") < holdout_month)
    )
    scored = dormancy.score(examples.filter(col("month") == holdout_month), weights)
    with open_output_store(spark, output_dir).release() as release:
        release.replace("risks", scored)
        release.notes["weights"] = weights
        release.notes["ordered_pair_share"] = dormancy.ordered_pair_share(scored)
    return release.read("risks")


def payback_date_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each business line's earliest, expected and latest break-even dates."""
    books = Books.open(spark, data_dir)
    return forecast_payback(
        build_revenue_entries(books), books.table("line_spend"), as_of
    )


def header_role_suggestions(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Infer each layout's date, amount, name and handle columns and compare with the fixed rules.

    Saves the workbook rows and quarantines unreadable workbooks.
    """
    topup_rows = Books.open(spark, data_dir).table("topup_rows")
    files = workbook_files(spark, data_dir, workbook_dir)
    workbook_rows = store_scan(open_output_store(spark, output_dir), files)
    return header_roles.suggest_roles(
        header_roles.count_cell_patterns(topup_rows, workbook_rows)
    )
