"""The ad ledger: daily follower and ad slot metrics per account, appended to the archived exports.

Exact duplicate ad rows are dropped, but corrections do not replace the original rows. The join
therefore fans out: each day has a row for every combination of its follower rows, distinct bottom
rows and distinct in-article rows. ``aggregate_daily_ad_totals`` computes the same totals without
materializing those rows, and is used by every report that only needs sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, when

from recoup.functions.cells import cell_date
from recoup.functions.columns import sum_counts, lookup_value
from recoup.functions.money import WIDE_INTEGER, from_cents, money, money_or_zero
from recoup.ledgers.readings import DAY_KEY, FOLLOWER_COUNTS, SLOT_KEY, in_reported_slot
from recoup.operators.frames import union_by_name
from recoup.operators.joins import SIDE, skew_join, many_to_many_join, thinned
from recoup.settings import STANDARD_RULES, Rules
from recoup.vocabulary import AD_TITLES, BOTTOM_SLOT, HISTORY_FILE_TOKEN, INLINE_SLOT

_SLOTS = {"bottom": BOTTOM_SLOT, "inline": INLINE_SLOT}
_FOLLOWER_COLUMNS = ["date", *FOLLOWER_COUNTS]


def _deduplicate_slot_metrics(slots: DataFrame) -> DataFrame:
    return (
        slots.filter(in_reported_slot())
        .select(*SLOT_KEY, "views", "clicks", "cents")
        .distinct()
    )


def _split_by_slot(slots: DataFrame) -> list[DataFrame]:
    return [
        _deduplicate_slot_metrics(slots)
        .filter(col("pos_type") == code)
        .select(
            *DAY_KEY,
            col("views").alias(f"{slot}_views"),
            col("clicks").alias(f"{slot}_clicks"),
            from_cents("cents").alias(f"{slot}_income"),
        )
        for slot, code in _SLOTS.items()
    ]


def join_slot_readings(slots: DataFrame) -> DataFrame:
    """Full outer join the distinct bottom and in-article readings on account and day."""
    samples = _split_by_slot(thinned(slots))
    return many_to_many_join(_split_by_slot(slots), DAY_KEY, "full", samples)


def build_database_ad_rows(
    accounts: DataFrame,
    followers: DataFrame,
    slots: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build ad ledger rows for the given accounts, dropping days without a follower row."""
    in_report_period = col("date") >= rules.ad_start
    account_names = accounts.select("origin_id", "account_name")
    follower_counts = followers.filter(in_report_period).select(
        "origin_id", *_FOLLOWER_COLUMNS
    )
    account_days = skew_join(
        follower_counts, account_names, ["origin_id"], spread_by=_FOLLOWER_COLUMNS
    )
    join_inputs = [account_days, *_split_by_slot(slots.filter(in_report_period))]
    side_index = lookup_value(
        "pos_type", {code: n for n, code in enumerate(_SLOTS.values(), 1)}
    )
    slot_sample = _deduplicate_slot_metrics(
        thinned(slots.filter(in_report_period))
    ).withColumn(SIDE, side_index)
    samples = [thinned(follower_counts), slot_sample]
    income = money_or_zero if rules.missing_slot_as_zero else col
    return (
        many_to_many_join(join_inputs, DAY_KEY, "left", samples)
        .withColumn(
            "total_income", money(income("bottom_income") + income("inline_income"))
        )
        .select(*AD_TITLES)
    )


def select_archived_ad_rows(
    ad_history: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Select rows of the first archived export (or all, per ``rules``) with file and row number."""
    archived = ad_history.filter(col("file_name").contains(HISTORY_FILE_TOKEN))
    if not rules.every_history_file:
        archived = archived.filter(
            col("file_name") == archived.agg(F.min("file_name")).scalar()
        )
    return archived.withColumns(
        {
            "origin_id": col("originid"),
            "account_name": col("nick_name"),
            "date": cell_date("date_cell"),
            **{
                name: money(name)
                for name in ("bottom_income", "inline_income", "total_income")
            },
        }
    ).select("file_name", "row_no", *AD_TITLES)


def build_ad_ledger(archived: DataFrame, database: DataFrame) -> DataFrame:
    """Union archived and database rows without deduplicating overlapping days."""
    return union_by_name(
        archived.select(*AD_TITLES, lit("history").alias("source")),
        database.withColumn("source", lit("database")),
    )


def aggregate_daily_ad_totals(
    accounts: DataFrame,
    followers: DataFrame,
    slots: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute ``build_database_ad_rows`` totals per account and day, in time linear in feed size.

    The join repeats each bottom reading once per in-article reading and follower row, and vice
    versa, so the totals can be derived from per-slot counts and sums.
    """
    in_report_period = col("date") >= rules.ad_start
    feed_rows = union_by_name(
        followers.filter(in_report_period).select(
            *DAY_KEY, _followers_gained().alias("gained")
        ),
        _deduplicate_slot_metrics(slots.filter(in_report_period)),
    )
    daily_stats = feed_rows.groupBy(*DAY_KEY).agg(
        count("gained").alias("follower_rows"),
        F.sum("gained").alias("gained"),
        *[agg_expr for slot in _SLOTS for agg_expr in _slot_aggregates(slot)],
    )

    follower_row_count = col("follower_rows")
    row_counts = {slot: greatest(f"{slot}_rows", lit(1)) for slot in _SLOTS}
    non_null_counts = (
        row_counts
        if rules.missing_slot_as_zero
        else {s: col(f"{s}_priced") for s in _SLOTS}
    )
    pair_count = row_counts["bottom"] * row_counts["inline"]
    cents = (
        col("bottom_cents") * non_null_counts["inline"]
        + col("inline_cents") * non_null_counts["bottom"]
    )
    account_days = daily_stats.filter(follower_row_count > 0).join(
        accounts, "origin_id", "left_semi"
    )
    return account_days.select(
        *DAY_KEY,
        (follower_row_count * pair_count).alias("row_count"),
        (
            follower_row_count
            * (pair_count - non_null_counts["bottom"] * non_null_counts["inline"])
        ).alias("null_amounts"),
        from_cents(follower_row_count * cents).alias("amount"),
        (col("gained") * pair_count).alias("followers_gained"),
        "follower_rows",
    )


def to_archived_totals(archived: DataFrame) -> DataFrame:
    """Map archived rows one-to-one to the ``aggregate_daily_ad_totals`` format."""
    return archived.select(
        *DAY_KEY,
        lit(1).cast("long").alias("row_count"),
        isnull("total_income").cast("long").alias("null_amounts"),
        col("total_income").alias("amount"),
        _followers_gained().alias("followers_gained"),
    )


def _followers_gained() -> Column:
    return greatest("new_followers", lit(0))


def _slot_aggregates(slot: str) -> list[Column]:
    in_slot = col("pos_type") == _SLOTS[slot]
    cents = when(in_slot, col("cents"))
    return [
        count_if(in_slot).alias(f"{slot}_rows"),
        count(cents).alias(f"{slot}_priced"),
        sum_counts(cents).cast(WIDE_INTEGER).alias(f"{slot}_cents"),
    ]
