"""Test the models against reference solutions, synthetic ground truth and holdout data."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, pmod, when

from recoup.ledgers.books import Books
from recoup.models import deal_prices, dormancy
from recoup.models import queries as models
from recoup.models.ad_rates import fit_income_regression
from recoup.models.payback_forecast import forecast_payback
from recoup.models.returns import compute_rates_of_return
from recoup.models.segments import SEGMENT_FEATURES, assign_segments
from recoup.reports.lines import build_revenue_entries
from recoup.settings import AS_OF
from recoup.sinks.store import Store
from recoup.sources.schemas import schema_ddl
from tests.support.compare import run_sql_definition, collect_sorted_rows
from tests.support.plans import get_max_task_row_share
from tests.support.tables import read_tables, sheet_rows, write_tables

FEBRUARY = date(2019, 2, 1)


def spend(spark, **amounts):
    rows = [(line, Decimal(amount)) for line, amount in amounts.items()]
    return spark.createDataFrame(rows, schema_ddl("line_spend"))


@pytest.fixture(scope="module")
def other_future_dir(given_dir, tmp_path_factory) -> str:
    """Copy the realistic portfolio with its holdout data altered to detect data leakage."""
    tables = read_tables(given_dir)
    holdout_deal_dates = {
        (deal.file_name, deal.row_no): deal.date
        for deal in run_sql_definition("deal_ledger", given_dir)
        if deal.date and deal.date >= FEBRUARY
    }
    for row in tables["deal_rows"]:
        if deal_date := holdout_deal_dates.get((row["file_name"], row["row_no"])):
            row.update(amount_first=1.0, amount_second=1.0)
            row.update(account_name=row["account_name"] if deal_date.day > 20 else None)
    tables["follower_daily"] = [
        r for r in tables["follower_daily"] if r["ref_date"] < FEBRUARY
    ]
    for row in tables["ad_slot_daily"]:
        if row["ref_date"] > date(2019, 3, 3):
            row["income"] = 1
    return write_tables(tmp_path_factory.mktemp("other future"), tables)


@pytest.mark.parametrize("portfolio", ["given_dir", "messy_dir"])
def test_income_regression_matches_numpy_least_squares(spark, request, portfolio):
    data_dir = request.getfixturevalue(portfolio)
    groups = defaultdict(list)
    for row in run_sql_definition("ad_slot_upsert", data_dir):
        observation = (1, row.views, row.clicks, row.income)
        if row.pos_type in (1, 4) and None not in observation:
            groups[row.pos_type, row.date.replace(day=1)].append(observation)

    fits = models.ad_income_regression(spark, data_dir).collect()
    assert len(fits) == sum(len(rows) >= 30 for rows in groups.values())
    for fit in fits:
        data = np.array(groups[fit.pos_type, fit.month], dtype=float)
        weights, (residual,), *_ = np.linalg.lstsq(data[:, :3], data[:, 3])
        assert fit.row_count == len(data)
        assert [fit.intercept, fit.per_view, fit.per_click] == pytest.approx(
            weights, rel=1e-8
        )
        assert fit.r_squared == pytest.approx(
            1 - residual / len(data) / data[:, 3].var()
        )


def test_regression_has_null_fit_if_collinear_and_null_r_squared_if_income_is_constant(
    spark,
):
    collinear_rows = [
        (1, AS_OF, 7 * n + 10**6, 3 * n, Decimal(n % 5)) for n in range(30)
    ]
    constant_income_rows = [(4, AS_OF, n, n % 4, Decimal("0.1")) for n in range(30)]
    undersized_group_rows = [(4, FEBRUARY, n, n % 4, Decimal(n)) for n in range(29)]
    slots_df = spark.createDataFrame(
        collinear_rows + constant_income_rows + undersized_group_rows,
        "pos_type int, date date, views long, clicks long, income decimal(28,8)",
    )
    assert [
        fit[3:] for fit in collect_sorted_rows(fit_income_regression(slots_df))
    ] == [
        (None, None, None, None),
        (pytest.approx(0.1), 0, 0, None),
    ]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_regression_detects_constant_columns_for_any_partitioning(
    spark_at_scale, partitions
):
    def build_metric(constant_slot: int, constant: float, modulus: int):
        return when(col("id") % 3 == constant_slot, constant).otherwise(
            col("id") % modulus
        )

    slots_df = spark_at_scale.range(0, 12_007, 1, partitions).select(
        (col("id") % 3).alias("pos_type"),
        add_months(lit(AS_OF), pmod(F.hash("id"), 12)).alias("date"),
        build_metric(0, 7, 101).cast("long").alias("views"),
        build_metric(1, 7, 53).cast("long").alias("clicks"),
        build_metric(2, 0.07, 29).cast("decimal(28,8)").alias("income"),
    )
    fits = fit_income_regression(slots_df).collect()
    constant_fit = (pytest.approx(0.07), 0, 0, None)
    assert len(fits) == 36
    assert all(
        fit[3:] == (constant_fit if fit.pos_type == 2 else (None,) * 4) for fit in fits
    )


def test_discounted_cash_flows_sum_to_allocated_spend(spark, given_dir):
    flows_by_account = defaultdict(dict)
    for day in run_sql_definition("ad_account_days", given_dir):
        if day.earned > 0:
            flows_by_account[day.origin_id][day.date] = float(day.earned)
    expected_spend = {
        account.origin_id: account.allocated_spend
        for account in run_sql_definition("account_ad_payback", given_dir)
        if account.allocated_spend > 0 and account.origin_id in flows_by_account
    }

    returns = models.account_rate_of_return(spark, given_dir).collect()
    assert {row.origin_id: row.allocated_spend for row in returns} == pytest.approx(
        expected_spend
    )
    for row in returns:
        flows = flows_by_account[row.origin_id]
        assert (row.first_day, row.flow_days) == (min(flows), len(flows))
        present_value = sum(
            flows[day] / row.daily_factor ** ((day - row.first_day).days + 1)
            for day in flows
        )
        assert present_value == pytest.approx(row.allocated_spend, rel=1e-10)


@pytest.mark.parametrize(
    ("first", "last", "paid"), [(9e9, 0.01, 1), (5, 0.01, 10**15), (4, 6, 10)]
)
def test_rate_of_return_handles_extreme_cash_flows(spark, first, last, paid):
    daily_df = spark.createDataFrame(
        [("a", AS_OF - timedelta(399), float(first), 1), ("a", AS_OF, float(last), 0)],
        "origin_id string, date date, revenue double, followers_gained long",
    )
    factor = (
        compute_rates_of_return(daily_df, spend(spark, ads=paid)).first().daily_factor
    )
    assert first / factor + last * factor**-400 == pytest.approx(paid, rel=1e-10)


def test_price_model_beats_median_baseline_without_leakage(
    spark, given_dir, other_future_dir, output_dir
):
    deals = [deal for deal in run_sql_definition("deal_ledger", given_dir) if deal.date]
    predictions_df = models.deal_price_model(spark, given_dir, output_dir)
    rows = predictions_df.collect()
    assert len(rows) == sum(deal.date >= FEBRUARY for deal in deals)
    assert all(0 < row.predicted_amount < np.inf for row in rows)

    train_amounts = [
        deal.amount for deal in deals if deal.date < FEBRUARY and (deal.amount or 0) > 0
    ]
    eval_pairs = [
        (row.amount, row.predicted_amount) for row in rows if (row.amount or 0) > 0
    ]
    amounts, predictions = np.array(eval_pairs, dtype=float).T
    error = np.abs(np.log(predictions / amounts)).mean()
    baseline = np.abs(np.log(float(np.median(train_amounts)) / amounts)).mean()
    assert error <= 0.4 * baseline
    model = Store(spark, output_dir).current()
    assert model.read("errors").first() == pytest.approx(
        (len(eval_pairs), error, baseline), rel=1e-3
    )

    columns = ["file_name", "row_no", "predicted_amount"]
    predicted = set(collect_sorted_rows(predictions_df, *columns))
    assert predicted > set(
        collect_sorted_rows(models.deal_price_model(spark, other_future_dir), *columns)
    )
    rescored_df = deal_prices.predict(model, Books.open(spark, given_dir).deals)
    assert predicted < set(collect_sorted_rows(rescored_df, *columns))


def test_income_forecast_beats_last_value_baseline_without_leakage(
    spark, given_dir, other_future_dir, output_dir
):
    incomes = defaultdict(lambda: defaultdict(Decimal))
    for row in run_sql_definition("ad_slot_upsert", given_dir):
        if row.pos_type in (1, 4) and row.income is not None:
            incomes[row.origin_id][row.date] += row.income
    train_incomes = {
        account: [
            days[day]
            for day in sorted(days)
            if date(2019, 2, 4) <= day <= date(2019, 3, 3)
        ]
        for account, days in incomes.items()
    }

    forecast_df = models.ad_income_forecast(spark, given_dir, output_dir)
    rows = forecast_df.collect()
    assert len(rows) == 7 * sum(len(values) >= 14 for values in train_incomes.values())
    assert all(row.actual == incomes[row.origin_id].get(row.date) for row in rows)
    assert all(0 <= row.forecast < np.inf for row in rows)

    eval_rows = [row for row in rows if row.actual is not None]
    error = sum(abs(row.forecast - float(row.actual)) for row in eval_rows)
    baseline = float(
        sum(abs(train_incomes[row.origin_id][-1] - row.actual) for row in eval_rows)
    )
    assert error <= 0.75 * baseline
    stored_metrics = Store(spark, output_dir).read("errors").first()
    assert stored_metrics == pytest.approx((len(eval_rows), error, baseline))

    altered_df = models.ad_income_forecast(spark, other_future_dir)
    assert collect_sorted_rows(altered_df.drop("actual")) == collect_sorted_rows(
        forecast_df.drop("actual")
    )


def test_segments_are_compact_and_deterministic(
    spark, spark_at_scale, given_dir, output_dir
):
    accounts = collect_sorted_rows(
        models.account_segments(spark, given_dir, output_dir)
    )
    assert accounts == collect_sorted_rows(
        models.account_segments(spark_at_scale, given_dir)
    )

    counts = defaultdict(list)
    for row in run_sql_definition("follower_upsert", given_dir):
        daily_counts = (row.total_followers, row.new_followers, row.lost_followers)
        if None not in daily_counts and daily_counts[0] > 0:
            counts[row.origin_id].append(daily_counts)
    means = np.array(
        [np.mean(days, 0) for _, days in sorted(counts.items()) if len(days) >= 7]
    )
    features = np.array([account[1:4] for account in accounts])
    assert features == pytest.approx(
        np.c_[np.log(means[:, 0]), means[:, 1:] / means[:, :1]]
    )

    segments = np.array([account[4] for account in accounts])
    points = (features - features.mean(0)) / features.std(0)
    centroids = np.array([points[segments == segment].mean(0) for segment in range(4)])
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_segments == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()
    profiles_df = Store(spark, output_dir).read("profiles")
    assert collect_sorted_rows(profiles_df, "segment", "account_count") == list(
        enumerate(np.bincount(segments))
    )


def test_segmentation_uses_all_cores_and_is_independent_of_partitioning(spark):
    noise = [(F.hash("id", lit(name)) / 2**31).alias(name) for name in SEGMENT_FEATURES]
    single_partition_df, multi_partition_df = (
        assign_segments(
            spark.range(0, 800, 1, n).select(col("id").alias("origin_id"), *noise), 4
        )
        for n in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )
    assert (
        get_max_task_row_share(single_partition_df)
        <= 2.5 / spark.sparkContext.defaultParallelism
    )


def test_dormancy_examples_cover_all_prior_months(spark, given_dir):
    books = Books.open(spark, given_dir)
    examples_df = dormancy.examples(
        books.deal_days, books.follower_readings, books.directory, FEBRUARY
    )
    months = {
        month
        for (month,) in collect_sorted_rows(examples_df.select("month").distinct())
    }
    assert (
        months >= {date(2018, month, 1) for month in range(2, 13)}
        and max(months) == FEBRUARY
    )


def test_accounts_with_identical_features_form_one_segment(spark):
    features_df = spark.createDataFrame(
        [(n, 1.0, 0.5, 0.0) for n in "ab"], ["origin_id", *SEGMENT_FEATURES]
    )
    assert collect_sorted_rows(assign_segments(features_df, 4), "segment") == [
        (0,),
        (0,),
    ]


def test_dormancy_model_ranks_dormant_accounts_higher_without_leakage(
    spark, given_dir, other_future_dir, output_dir
):
    recent_deal_counts = defaultdict(int)
    active_handles = set()
    for deal in run_sql_definition("deal_ledger", given_dir):
        if deal.account_id is not None and deal.date:
            recent_deal_counts[deal.account_id] += (
                date(2018, 11, 1) <= deal.date < FEBRUARY
            )
            if deal.date.replace(day=1) == FEBRUARY:
                active_handles.add(deal.account_id)
    scored_df = models.account_dormancy_risk(spark, given_dir, output_dir)
    assert collect_sorted_rows(scored_df.drop("risk")) == [
        (handle, count, handle not in active_handles)
        for handle, count in sorted(recent_deal_counts.items())
        if count
    ]

    rows = scored_df.collect()
    dormant_risks, active_risks = (
        [r.risk for r in rows if r.went_dormant is flag] for flag in (True, False)
    )
    auc = (np.sign(np.subtract.outer(dormant_risks, active_risks)).mean() + 1) / 2
    assert auc >= 0.85
    metadata = Store(spark, output_dir).current().notes
    assert (
        metadata["ordered_pair_share"] == pytest.approx(auc)
        and "intercept" in metadata["weights"]
    )

    altered_df = models.account_dormancy_risk(spark, other_future_dir)
    assert collect_sorted_rows(altered_df, "account_id", "risk") == collect_sorted_rows(
        scored_df, "account_id", "risk"
    )


def test_payback_forecast_recovers_synthetic_decay_and_payback_date(spark):
    days = [(AS_OF - timedelta(days_ago), days_ago // 7) for days_ago in range(70)]
    decaying_rows = [
        ("ads", "a", day, Decimal(2**weeks_ago * 16), None) for day, weeks_ago in days
    ]
    constant_rows = [("dispatch", "c", day, Decimal(10), None) for day, _ in days]
    churning_rows = [
        ("novel", str(last_week), day, Decimal(1), "一")
        for day, weeks_ago in days
        for last_week in range(weeks_ago + 1)
    ]
    entries_df = spark.createDataFrame(
        decaying_rows + constant_rows + churning_rows,
        "line string, earner string, date date, amount decimal(28,8), source_tag string",
    )
    ad_spend = sum(entry[3] for entry in decaying_rows) + 7 * 8 + 2 * 4 - 1
    spend_df = spend(spark, ads=ad_spend, dispatch=795, novel=10_000, novel_batch_1=10)
    lines = {
        row.line: row for row in forecast_payback(entries_df, spend_df, AS_OF).collect()
    }

    assert (lines["ads"].weekly_decay, lines["ads"].expected_on) == (
        0.5,
        AS_OF + timedelta(9),
    )
    assert lines["dispatch"][-4:] == ("on_course", *[AS_OF + timedelta(10)] * 3)
    assert lines["novel"].weekly_decay == 0 and lines["novel"].weekly_churn > 0.1
    assert lines["novel"][-4:] == ("out_of_reach", None, None, None)
    assert lines["novel_batch_1"][-4:] == ("paid_back", *[AS_OF - timedelta(69)] * 3)
    assert lines["idle"].status == "no_spend"


@pytest.mark.parametrize("days", [1, 7, 1090, 1100, 10_000, 2_000_000])
def test_constant_revenue_yields_payback_date_at_any_horizon(spark, days):
    entries_df = spark.createDataFrame(
        [
            ("dispatch", "c", AS_OF - timedelta(days_ago), Decimal(10), None)
            for days_ago in range(70)
        ],
        "line string, earner string, date date, amount decimal(28,8), source_tag string",
    )
    forecast_df = forecast_payback(
        entries_df, spend(spark, dispatch=700 + 10 * days), AS_OF
    )
    line = forecast_df.filter("line = 'dispatch'").first()
    assert line[-4:] == ("on_course", *[AS_OF + timedelta(days)] * 3)


def test_month_ahead_forecast_interval_contains_actual_payback_date(spark, given_dir):
    actual_date = date(2019, 3, 3)
    revenue_by_line = defaultdict(Decimal)
    for row in run_sql_definition("daily_line_revenue", given_dir):
        if row.date and row.date <= actual_date:
            revenue_by_line[row.line] += row.revenue
    entries_df = build_revenue_entries(Books.open(spark, given_dir))
    forecast_df = forecast_payback(
        entries_df, spend(spark, **revenue_by_line), date(2019, 2, 3)
    )
    grand_total = forecast_df.filter("line = 'grand_total'").first()
    assert grand_total.earliest_on <= actual_date <= grand_total.latest_on
    assert abs((grand_total.expected_on - actual_date).days) <= 7


def test_header_suggestions_detect_missed_and_misread_columns(
    spark, given_dir, tmp_path
):
    rows = [
        [f"晨曦{n}号书屋", n + 0.25, f"chenxi_a{n}b2c3", 43500 + n, n] for n in range(9)
    ]
    tables = read_tables(given_dir)
    tables["topup_rows"] += sheet_rows(
        "回本.xlsx",
        {"充值": [["公众号昵称", "实收金额", "微信ID", "哪天", "序号"], *rows]},
    )
    suggestions_df = models.header_role_suggestions(
        spark, write_tables(tmp_path, tables)
    )
    findings_df = suggestions_df.filter("verdict in ('missed', 'misread', 'doubtful')")
    assert collect_sorted_rows(findings_df, "verdict", "role", "suggested_header") == [
        ("misread", "amount", "当日充值"),
        ("missed", "amount", "实收金额"),
        ("missed", "amount", "当天充值(分成后)"),
        ("missed", "date", "哪天"),
        ("missed", "handle", "微信ID"),
        ("missed", "name", "公众号昵称"),
    ]
