"""Analytics queries that run against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recoup.analytics import accounts, ads, audience, channels, deals, upgrades
from recoup.ledgers.books import Books
from recoup.ledgers.deals import filter_deals_since_upgrade
from recoup.settings import AS_OF, REPORTING_START


def account_revenue_by_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return ad, novel and deal revenue by handle and month."""
    books = Books.open(spark, data_dir)
    return accounts.calculate_monthly_revenue(
        books.reported_slots, books.directory, books.novel, books.deals, as_of
    )


def top_accounts_by_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, places: int = 10
) -> DataFrame:
    """Return each month's top handles by revenue, with their share and previous month's rank."""
    return accounts.rank_monthly_top_earners(
        account_revenue_by_month(spark, data_dir, as_of), places
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank the portfolio's handles by revenue and assign ABC tiers by cumulative share."""
    return accounts.calculate_revenue_concentration(
        account_revenue_by_month(spark, data_dir, as_of)
    )


def account_ad_payback(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Allocate ad spend by followers gained; return each account's payback and break-even date."""
    books = Books.open(spark, data_dir)
    daily = accounts.ad_account_days(books.ad_totals, as_of)
    return accounts.calculate_ad_payback(daily, books.table("line_spend"))


def dispatch_channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost, top-ups and payback of dispatched orders by channel and month, with totals."""
    return channels.calculate_channel_payback(
        Books.open(spark, data_dir).table("topup_rows")
    )


def account_deal_statement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Number each handle's post-upgrade deals and add running and month-to-date balances."""
    books = Books.open(spark, data_dir)
    return deals.build_statements(
        filter_deals_since_upgrade(books.deals, books.upgrades, as_of)
    )


def account_rate_card(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the price range, exact quartiles and latest price by handle and placement."""
    return deals.build_rate_cards(Books.open(spark, data_dir).deals, as_of)


def deal_price_per_follower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's price per thousand followers, using the count as of the deal date."""
    books = Books.open(spark, data_dir)
    return deals.calculate_prices_per_follower(
        books.deals, books.current_followers, books.directory
    )


def advertiser_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return advertiser retention and revenue by cohort and months since the first deal."""
    return deals.retention(Books.open(spark, data_dir).deals, as_of)


def approx_deal_reach(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REPORTING_START,
    as_of: date = AS_OF,
    period_days: int = 30,
) -> DataFrame:
    """Estimate distinct handles and advertisers with deals in each day's trailing window."""
    return deals.estimate_rolling_reach(
        Books.open(spark, data_dir).deals, start_date, as_of, period_days
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the heavy-hitter handles in the deal ledger, with their line counts."""
    return deals.find_heavy_hitter_handles(Books.open(spark, data_dir).deals, min_share)


def upgrade_before_after(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, period_days: int = 30
) -> DataFrame:
    """Compare each handle's deals, ad income and growth ``period_days`` pre- and post-upgrade."""
    return upgrades.compare_pre_post_upgrade(
        Books.open(spark, data_dir), as_of, period_days
    )


def upgrade_cohort_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return cumulative post-upgrade deal revenue per handle, by upgrade month and cohort age."""
    books = Books.open(spark, data_dir)
    return upgrades.build_cohort_curves(books.upgrades, books.deal_days, as_of)


def ad_slot_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click-through rate and RPM by account, slot and month, plus the portfolio RPM."""
    return ads.calculate_slot_efficiency(Books.open(spark, data_dir).reported_slots)


def ad_income_anomalies(
    spark: SparkSession, data_dir: str, z_threshold: float = 4.0
) -> DataFrame:
    """Find days with outlier income, by z-score against the slot's previous four weeks."""
    return ads.detect_income_anomalies(
        Books.open(spark, data_dir).reported_slots, z_threshold
    )


def approx_ad_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of daily ad income per account, by month and slot."""
    return ads.estimate_income_quantiles(Books.open(spark, data_dir).reported_slots)


def portfolio_followers_daily(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REPORTING_START,
    as_of: date = AS_OF,
    max_fill_days: int = 7,
) -> DataFrame:
    """Return daily portfolio followers, gains and losses; forward-fill totals over short gaps."""
    followers = Books.open(spark, data_dir).current_followers
    return audience.calculate_daily_audience(
        followers, start_date, as_of, max_fill_days
    )
