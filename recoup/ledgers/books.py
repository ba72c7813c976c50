"""A single entry point that builds a portfolio's ledgers from their input tables."""

from collections.abc import Callable, Collection
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from recoup.ledgers import ads, deals, readings, roster, topups, upgrades
from recoup.operators.frames import union_by_name
from recoup.parallel import run_in_parallel
from recoup.settings import STANDARD_RULES, Rules
from recoup.sources.tables import read_table
from recoup.workspace import stage


class Books:
    """Exposes the ledgers as DataFrames. Input tables are loaded lazily.

    Args:
        spark: The session that the inputs belong to.
        table_loader: Returns an input table by its name in ``sources.schemas``, for example
            ``spark.table`` for a catalog or ``frames.__getitem__`` for a dict of DataFrames.
        rules: Business rules that control what the ledgers include.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_loader: Callable[[str], DataFrame],
        rules: Rules = STANDARD_RULES,
    ):
        self.spark = spark
        self.table = cache(table_loader)
        self.rules = rules

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, rules: Rules = STANDARD_RULES
    ) -> "Books":
        """Create an instance from a directory of Parquet tables, validating each schema on read."""
        return cls(spark, partial(read_table, spark, data_dir), rules)

    def taking(
        self, table_names: Collection[str], override_loader: Callable[[str], DataFrame]
    ) -> "Books":
        """Return a copy that loads the named tables from another source, such as raw workbooks."""

        def load_table(name: str) -> DataFrame:
            return override_loader(name) if name in table_names else self.table(name)

        return Books(self.spark, load_table, self.rules)

    def require(self, *table_names: str) -> "Books":
        """Open inputs eagerly, so an invalid one fails the job before anything is written."""
        run_in_parallel(
            self.spark, *[partial(self.table, name) for name in table_names]
        )
        return self

    def stage_roster(self) -> None:
        """Materialize the roster once, for jobs that reuse it across several outputs."""
        self.roster = stage(self.roster, "roster")

    @cached_property
    def roster(self) -> DataFrame:
        """The handles in the reporting cohort."""
        return roster.get_cohort_handles(self.table("roster_rows"), self.rules)

    @cached_property
    def directory(self) -> DataFrame:
        """Lookup table with the database key, handle and name of every account."""
        return roster.build_account_directory(self.table("accounts"))

    @cached_property
    def roster_accounts(self) -> DataFrame:
        """The accounts whose handle is in the roster."""
        return roster.filter_roster_accounts(self.directory, self.roster)

    @cached_property
    def upgrade_notices(self) -> DataFrame:
        """All upgrade notices."""
        return upgrades.upgrade_notices(self.table("notifications"), self.rules)

    @cached_property
    def first_notices(self) -> DataFrame:
        """The earliest upgrade notice per handle, including handles outside the roster."""
        return upgrades.first_notices(self.upgrade_notices, self.directory)

    @cached_property
    def noticed_upgrades(self) -> DataFrame:
        """The timestamp of each roster handle's earliest upgrade notice."""
        roster_notices = self.first_notices.join(self.roster, "account_id")
        return roster_notices.select("account_id", "account_name", "upgraded_at")

    @cached_property
    def hand_kept_upgrades(self) -> DataFrame:
        """All rows of the manually maintained upgrade supplement."""
        return upgrades.normalize_supplement(self.table("upgrade_supplement"))

    @cached_property
    def upgrades(self) -> DataFrame:
        """One upgrade record per roster handle that has a notice or a supplement row.

        The result is staged on first access. It is joined to the much larger deal ledger, and its
        actual size is needed to choose between a broadcast join and a shuffle join.
        """
        notices = self.first_notices
        manual_upgrades = self.hand_kept_upgrades
        return stage(
            upgrades.backfill_upgrades(notices, manual_upgrades, self.roster),
            "upgrades",
        )

    @cached_property
    def deals(self) -> DataFrame:
        """The deal ledger."""
        return deals.deal_lines(self.table("deal_rows"))

    @cached_property
    def deal_days(self) -> DataFrame:
        """The deal ledger aggregated by handle and day."""
        return deals.aggregate_daily_deals(self.deals)

    @cached_property
    def novel(self) -> DataFrame:
        """The novel ledger."""
        return topups.novel_topups(self.table("topup_rows"))

    @cached_property
    def dispatch(self) -> DataFrame:
        """The dispatch ledger."""
        return topups.dispatch_topups(self.table("topup_rows"))

    @cached_property
    def slot_readings(self) -> DataFrame:
        """The ad feed, including duplicates and corrections."""
        return readings.slot_readings(self.table("ad_slot_daily"))

    @cached_property
    def current_slots(self) -> DataFrame:
        """The latest ad metrics per account, day and slot."""
        return readings.with_income(readings.latest_slot_readings(self.slot_readings))

    @cached_property
    def reported_slots(self) -> DataFrame:
        """The latest ad metrics for the bottom and in-article slots."""
        return self.current_slots.filter(readings.in_reported_slot())

    @cached_property
    def follower_readings(self) -> DataFrame:
        """The follower feed, including duplicates and corrections."""
        return readings.follower_readings(self.table("follower_daily"))

    @cached_property
    def current_followers(self) -> DataFrame:
        """The latest follower counts per account and day."""
        return readings.latest_follower_readings(self.follower_readings)

    @cached_property
    def database_ads(self) -> DataFrame:
        """The ad ledger's rows from the database."""
        return ads.build_database_ad_rows(
            self.roster_accounts, self.follower_readings, self.slot_readings, self.rules
        )

    @cached_property
    def archived_ads(self) -> DataFrame:
        """The ad ledger's rows from the archived exports."""
        return ads.select_archived_ad_rows(self.table("ad_history"), self.rules)

    @cached_property
    def ads(self) -> DataFrame:
        """The full ad ledger."""
        return ads.build_ad_ledger(self.archived_ads, self.database_ads)

    @cached_property
    def ad_totals(self) -> DataFrame:
        """Partial aggregates by account and day that sum to the ad ledger's totals."""
        database_totals = ads.aggregate_daily_ad_totals(
            self.roster_accounts, self.follower_readings, self.slot_readings, self.rules
        )
        return union_by_name(
            ads.to_archived_totals(self.archived_ads),
            database_totals.drop("follower_rows"),
        )
