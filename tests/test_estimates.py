"""Check that approximate aggregations stay within their error bounds."""

from collections import defaultdict
from datetime import timedelta

import pytest

from recoup.analytics.queries import approx_ad_income_quantiles, approx_deal_reach
from tests.support.compare import run_sql_definition


@pytest.mark.parametrize("portfolio", ["given_dir", "messy_dir"])
def test_deal_reach_distinct_counts_are_within_tolerance(spark, request, portfolio):
    data_dir = request.getfixturevalue(portfolio)
    deals_by_date = defaultdict(list)
    for deal in run_sql_definition("deal_ledger", data_dir):
        deals_by_date[deal.date].append(deal)

    reach_rows = approx_deal_reach(spark, data_dir).collect()
    assert len(reach_rows) == 191
    for row in reach_rows:
        deals = [
            deal
            for lag in range(30)
            for deal in deals_by_date[row.date - timedelta(lag)]
        ]
        assert row.deal_count == len(deals)
        for estimate, distinct_values in (
            (row.approx_accounts, {deal.account_id for deal in deals} - {None}),
            (row.approx_advertisers, {deal.advertiser for deal in deals} - {None}),
        ):
            tolerance = max(2, 0.05 * len(distinct_values)) if distinct_values else 0
            assert abs(estimate - len(distinct_values)) <= tolerance


@pytest.mark.parametrize("portfolio", ["given_dir", "messy_dir"])
def test_income_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, portfolio
):
    data_dir = request.getfixturevalue(portfolio)
    groups = defaultdict(list)
    for row in run_sql_definition("ad_slot_upsert", data_dir):
        if row.pos_type in (1, 4) and row.income is not None:
            groups[row.date.replace(day=1), row.pos_type].append(row.income)

    quantile_rows = approx_ad_income_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        incomes = sorted(groups[row.month, row.pos_type])
        size = len(incomes)
        assert (row.row_count, row.min_income, row.max_income) == (
            size,
            incomes[0],
            incomes[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, income in enumerate(incomes, start=1)
                if income == estimate
            ]
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.005 * size + 1
            )
