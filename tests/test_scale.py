"""Tests for the physical plan properties that determine how jobs scale to large inputs."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
)

from recoup.analytics.deals import build_statements
from recoup.definitions import build_sql_definition
from recoup.ledgers import ads
from recoup.ledgers.books import Books
from recoup.ledgers.deals import filter_deals_since_upgrade, sort_deals_since_upgrade
from recoup.ledgers.readings import FOLLOWER_COUNTS
from recoup.plans.export import export_ledgers
from recoup.reports.payback import build_payback_report
from recoup.settings import AS_OF, Rules
from recoup.sinks.store import Store
from recoup.sources.tables import read_table
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.plans import (
    get_max_task_row_share,
    with_read_counter,
    get_physical_plan,
)


def test_payback_report_pushes_down_filters_prunes_columns_and_avoids_udfs(
    spark, given_dir
):
    plan = get_physical_plan(build_payback_report(Books.open(spark, given_dir), AS_OF))
    assert (
        "GreaterThanOrEqual(ref_date,2018-09-01)" in plan
        and "In(pos_type, [1,4])" in plan
    )
    read_schemas = " ".join(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert not any(
        column in read_schemas for column in ("loaded_at", "nick_name", "cumulate_user")
    )
    assert not any(
        node in plan for node in ("Python", "NestedLoop", "CartesianProduct")
    )


def test_upgrade_join_is_broadcast_if_small_and_salted_if_large(
    spark, spark_at_scale, given_dir
):
    def get_join_plan(session) -> str:
        books = Books.open(session, given_dir)
        return get_physical_plan(
            filter_deals_since_upgrade(books.deals, books.upgrades, AS_OF)
        )

    small_plan = get_join_plan(spark)
    large_plan = get_join_plan(spark_at_scale)
    assert "BroadcastHashJoin" in small_plan and "hashpartitioning" not in small_plan
    assert "SortMergeJoin" in large_plan and "_salt" in large_plan
    assert "EqualTo(sheet_index,0)" in small_plan and "remark" not in small_plan


def test_deal_sort_skips_extra_repartition_after_shuffle_join(
    spark_at_scale, given_dir
):
    books = Books.open(spark_at_scale, given_dir)
    plan = get_physical_plan(
        sort_deals_since_upgrade(books.deals, books.upgrades, AS_OF)
    )
    assert "rangepartitioning" in plan and "RoundRobinPartitioning" not in plan


def test_date_cell_is_parsed_once_across_comparisons(spark, given_dir):
    books = Books.open(spark, given_dir)
    assert (
        get_physical_plan(
            filter_deals_since_upgrade(books.deals, books.upgrades, AS_OF)
        ).count("date_add(")
        == 1
    )


@pytest.mark.parametrize("missing_slot_as_zero", [False, True])
def test_ad_totals_match_aggregated_ledger_rows(spark, messy_dir, missing_slot_as_zero):
    books = Books.open(
        spark, messy_dir, Rules(missing_slot_as_zero=missing_slot_as_zero)
    )
    expected = books.database_ads.groupBy("origin_id", "date").agg(
        count("*"),
        count_if(isnull("total_income")),
        coalesce(F.sum("total_income"), lit(0)),
        F.sum(greatest("new_followers", lit(0))),
    )
    totals = ads.aggregate_daily_ad_totals(
        books.roster_accounts, books.follower_readings, books.slot_readings, books.rules
    )
    assert collect_sorted_rows(totals.drop("follower_rows")) == collect_sorted_rows(
        expected
    )


def test_ad_totals_aggregate_a_trillion_ledger_rows_without_materializing_them(spark):
    readings = spark.range(10_000).select(
        lit("gh_a").alias("origin_id"),
        lit(date(2019, 3, 1)).alias("date"),
        *[col("id").alias(name) for name in ("views", "clicks", "new_followers")],
        lit(50).alias("cents"),
    )
    slots = readings.withColumn("pos_type", explode(lit([1, 4])))
    totals = ads.aggregate_daily_ad_totals(
        readings.select("origin_id").distinct(), readings, slots
    )
    assert collect_sorted_rows(totals, "row_count", "amount") == [(10**12, 10**12)]


@pytest.mark.parametrize("crowded_slot", [1, 4])
def test_ledger_rows_for_skewed_day_are_distributed_across_tasks(
    spark_at_scale, crowded_slot
):
    metric_columns = ("views", "clicks", "cents", *FOLLOWER_COUNTS)
    readings = spark_at_scale.createDataFrame(
        [
            ("gh_a", "A", date(2019, 3, 1), *[n] * len(metric_columns))
            for n in range(600)
        ],
        ["origin_id", "account_name", "date", *metric_columns],
    )
    first_reading = readings.filter("views = 0")
    slots = readings.withColumn("pos_type", explode(lit([1, 4]))).filter(
        (col("pos_type") == crowded_slot) | (col("views") < 2)
    )
    for df in (
        ads.join_slot_readings(slots),
        ads.build_database_ad_rows(first_reading, first_reading, slots),
    ):
        assert df.count() == 1200
        assert get_max_task_row_share(df) < 0.7


def test_skew_detection_scans_ad_feed_once(spark_at_scale, messy_dir):
    books = Books.open(spark_at_scale, messy_dir)
    slots, slot_rows_read = with_read_counter(books.slot_readings)
    followers, follower_rows_read = with_read_counter(books.follower_readings)
    ads.build_database_ad_rows(books.directory, followers, slots)
    assert slot_rows_read.value == books.slot_readings.count()
    # A second scan counts follower rows per account for the account name join.
    assert follower_rows_read.value == 2 * books.follower_readings.count()


def test_export_computes_roster_once_for_upgrades_and_ads(spark, messy_dir, output_dir):
    def count_roster_rows_read(job) -> int:
        roster_df, rows_read = with_read_counter(
            read_table(spark, messy_dir, "roster_rows")
        )
        job(Books.open(spark, messy_dir).taking(["roster_rows"], lambda _: roster_df))
        return rows_read.value

    def run_export(books: Books) -> None:
        totals = export_ledgers(books, output_dir)
        assert_matches_sql(
            totals, build_sql_definition("detail_ledger_export"), messy_dir
        )

    assert (
        count_roster_rows_read(run_export)
        == count_roster_rows_read(lambda books: books.roster.collect())
        > 0
    )


def test_task_retries_do_not_lose_or_duplicate_rows(
    spark_at_scale, messy_dir, output_dir
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def read_flaky_table(name: str):
        df = read_table(spark_at_scale, messy_dir, name)
        return df.mapInArrow(fail_first_attempt, df.schema)

    books = Books(spark_at_scale, read_flaky_table)
    with Store(spark_at_scale, output_dir).release() as release:
        reported_deals = filter_deals_since_upgrade(books.deals, books.upgrades, AS_OF)
        release.replace("deal_ledger", books.deals)
        release.replace("account_deal_statement", build_statements(reported_deals))
    for name in ("deal_ledger", "account_deal_statement"):
        assert_matches_sql(release.read(name), build_sql_definition(name), messy_dir)
