"""Streaming jobs that maintain the first-upgrade register and post-upgrade deal revenue."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from recoup.functions.columns import sum_counts
from recoup.functions.dates import month_start
from recoup.functions.money import WIDE_INTEGER, sum_money
from recoup.ledgers.books import Books
from recoup.ledgers.deals import filter_deal_days_since_upgrade, deal_lines
from recoup.ledgers.upgrades import (
    NOTICE_ORDER,
    backfill_upgrades,
    first_notices,
    upgrade_notices,
)
from recoup.operators.frames import with_pushdown_barrier, union_by_name
from recoup.operators.winners import earliest_per_key
from recoup.sinks.store import Release, Store
from recoup.streaming.batches import write_stream_to_store
from recoup.streaming.changes import ChangeLog, RetractableTable
from recoup.workspace import stage

_HANDLE_DAY_KEY = ["account_id", "date"]


def _merge_notices(notices: DataFrame, key: str = "account_id") -> DataFrame:
    return earliest_per_key(notices, [key], NOTICE_ORDER, summed=["notice_count"])


def _sum_deals_by_day(deals: DataFrame) -> DataFrame:
    return deals.groupBy(*_HANDLE_DAY_KEY).agg(
        sum_counts("deal_count").alias("deal_count"),
        sum_money("amount").alias("amount"),
    )


REGISTER = ChangeLog("upgrade_register", _merge_notices)
REVENUE = RetractableTable("post_upgrade_revenue", by_hash="account_id")

_DEAL_DAYS = ChangeLog("deal_days", _sum_deals_by_day, by_hash="account_id")
_NOTICES = ChangeLog(
    "first_notices",
    partial(earliest_per_key, keys=["origin_id"], order=NOTICE_ORDER),
    by_hash="origin_id",
)


def maintain_first_upgrades(
    notifications: DataFrame, directory: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain a register of the earliest upgrade notice and the notice count per handle."""
    handles = directory.filter(col("account_id") != "").select(
        "origin_id", "account_id"
    )

    def update_register(release: Release, batch_df: DataFrame) -> None:
        account_notices = _merge_notices(
            batch_df.withColumn("notice_count", lit(1)), "origin_id"
        )
        columns = ["account_id", *NOTICE_ORDER, "origin_id", "notice_count"]
        REGISTER.add(
            release, account_notices.join(handles, "origin_id").select(*columns)
        )

    return write_stream_to_store(upgrade_notices(notifications), store, update_register)


def maintain_post_upgrade_revenue(
    deal_rows: DataFrame,
    notifications: DataFrame,
    books: Books,
    store: Store,
    as_of: date,
) -> DataStreamWriter:
    """Maintain monthly post-upgrade deal revenue per handle, regardless of arrival order.

    All deals are retained as daily totals per handle, since a later notice or as-of date can make
    any of them eligible. Each micro-batch adds its deals to the monthly totals and recomputes only
    the handles that received a notice. Revenue stored for a different as-of date, roster,
    supplement or account directory is restated immediately.
    """
    books.stage_roster()
    metadata = {"as_of": str(as_of), "static_inputs": _checksum_of_static_inputs(books)}
    _restate_revenue(metadata, store, books)
    deals = with_pushdown_barrier(deal_lines(deal_rows), "date").dropna(
        subset=_HANDLE_DAY_KEY
    )
    events = union_by_name(
        deals.select(*_HANDLE_DAY_KEY, "amount"), upgrade_notices(notifications)
    )

    def update_revenue(release: Release, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df, "batch")
        is_notice = col("notice_id").isNotNull()
        new_deals = _sum_deals_by_day(
            batch_df.filter(~is_notice).withColumn("deal_count", lit(1))
        )
        notices = batch_df.filter(is_notice).select("origin_id", *NOTICE_ORDER)
        _process_batch(release, stage(new_deals, "new-deals"), notices, books, as_of)
        release.notes.update(metadata)

    return write_stream_to_store(events, store, update_revenue)


def _process_batch(
    release: Release, deals: DataFrame, notices: DataFrame, books: Books, as_of: date
) -> None:
    notified_handles = books.directory.join(
        notices.select("origin_id").distinct(), "origin_id"
    )
    notified_handles = stage(
        notified_handles.select("account_id").dropna().distinct(), "notified"
    )
    affected_handles = union_by_name(
        notified_handles, deals.select("account_id")
    ).distinct()
    historical_deals = _DEAL_DAYS.look_up(release, notified_handles, like=deals)
    _DEAL_DAYS.add(release, deals)
    _NOTICES.add(release, notices)

    origin_ids = stage(
        books.directory.join(affected_handles, "account_id").select("origin_id"),
        "accounts",
    )
    account_notices = _NOTICES.look_up(release, origin_ids)
    new_revenue = _compute_revenue(
        union_by_name(historical_deals, deals), account_notices, books, as_of
    )
    stored_revenue = REVENUE.look_up(release, affected_handles, like=new_revenue)
    retained_revenue = stored_revenue.join(notified_handles, "account_id", "left_anti")
    REVENUE.revise(
        release,
        stored_revenue,
        _sum_revenue_by_month(union_by_name(new_revenue, retained_revenue)),
    )


def _compute_revenue(
    daily_deals: DataFrame, notices: DataFrame, books: Books, as_of: date
) -> DataFrame:
    earliest_notices = first_notices(notices, books.directory)
    upgrades = backfill_upgrades(
        earliest_notices, books.hand_kept_upgrades, books.roster
    )
    eligible_deals = filter_deal_days_since_upgrade(
        daily_deals, upgrades, as_of
    ).withColumns(
        {
            "month": month_start("date"),
            "revenue": col("amount"),
            "last_deal_date": col("date"),
        }
    )
    return _sum_revenue_by_month(eligible_deals)


def _sum_revenue_by_month(revenue: DataFrame) -> DataFrame:
    return revenue.groupBy("account_id", "month").agg(
        sum_counts("deal_count").alias("deal_count"),
        sum_money("revenue").alias("revenue"),
        F.max("last_deal_date").alias("last_deal_date"),
    )


def _checksum_of_static_inputs(books: Books) -> str:
    inputs = [
        books.roster,
        books.directory.select("origin_id", "account_id"),
        books.hand_kept_upgrades.select("account_id", "upgrade_date"),
    ]
    hashes = [
        df.select(xxhash64(lit(i), "*").alias("hash")) for i, df in enumerate(inputs)
    ]
    return str(
        union_by_name(*hashes).agg(F.sum(col("hash").cast(WIDE_INTEGER))).first()[0]
    )


def _restate_revenue(metadata: dict[str, str], store: Store, books: Books) -> None:
    """Recompute stored revenue if the as-of date or the static inputs have changed.

    If only the as-of date changed, months before the earlier of the two dates are unaffected.
    """
    stored_metadata = {
        key: store.current().notes.get(key, value) for key, value in metadata.items()
    }
    if stored_metadata == metadata:
        return
    as_of = date.fromisoformat(metadata["as_of"])
    first_month = str(date.min)
    if stored_metadata["static_inputs"] == metadata["static_inputs"]:
        first_month = str(
            min(as_of, date.fromisoformat(stored_metadata["as_of"])).replace(day=1)
        )
    with store.release() as release:
        daily_deals = _DEAL_DAYS.read(release).filter(col("date") >= first_month)
        stored_revenue = REVENUE.read(release).filter(col("month") >= first_month)
        REVENUE.revise(
            release,
            stored_revenue,
            _compute_revenue(daily_deals, _NOTICES.read(release), books, as_of),
        )
        release.notes.update(metadata)
