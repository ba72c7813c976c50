"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Callable, Sequence
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from recoup.operators.frames import union_by_name
from recoup.workspace import stage

SAMPLE_SHARE = 1 / 16
SIDE = "_side"
MAX_BROADCAST_ROWS = 50_000

_SALTS_PER_PARTITION = 4
_BUCKETS_PER_SALT = 16
_ROW_WISE_JOINS = ("inner", "left", "left_semi", "left_anti")
_MANY_TO_MANY_JOINS = ("inner", "left", "full")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    shuffle: bool = False,
    join_with: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, keys, how)``, spreading hot keys in ``rows`` across tasks.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, rows are counted per
    hash bucket of the join key. Rows in hot buckets are salted by the ``spread_by`` columns, and
    only those buckets' lookup rows are replicated for each salt. Use ``many_to_many_join`` if the
    lookup can also be skewed.

    With ``shuffle``, neither side is broadcast, regardless of Spark's size estimates.

    ``join_with`` replaces Spark's join and also disables the broadcast. It receives both sides and
    the join columns, and must process each left row independently.
    """
    if how not in _ROW_WISE_JOINS:
        raise ValueError(
            f"a balanced join must be one of {_ROW_WISE_JOINS}, got {how!r}"
        )
    if not (shuffle or join_with) and fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)

    def join_sides(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        if join_with:
            return join_with(left, right, on)
        return left.join(right.hint("merge") if shuffle else right, list(on), how)

    cast_keys = [col(key).cast(dict(rows.dtypes)[key]) for key in keys]
    bucket = pmod(xxhash64(*cast_keys), _salt_count(rows) * _BUCKETS_PER_SALT)
    bucket_counts = rows.groupBy(bucket.alias("_bucket")).agg(
        F.count("*").alias("_work")
    )
    bucket_counts = stage(bucket_counts, "key-counts")
    total_rows, max_bucket_rows = bucket_counts.agg(
        F.sum("_work"), F.max("_work")
    ).first()
    if total_rows is None or max_bucket_rows * _salt_count(rows) <= total_rows:
        return join_sides(rows, lookup, *keys)
    hot_buckets = broadcast(_find_skewed_groups(bucket_counts, lit(total_rows)))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        bucketed = side.withColumn("_bucket", bucket).join(
            hot_buckets, "_bucket", "left"
        )
        return bucketed.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(rows, _row_salt(spread_by))
    replicated = add_salt(lookup, explode(_all_salts()))
    return join_sides(salted, replicated, *keys, "_salt").drop("_salt")


def many_to_many_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
    samples: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Join two or more DataFrames in order, any of which may have skewed keys.

    A key's work is the product of its row counts. A key with a large share of the total work is
    salted on its largest side and replicated for each salt on the others. Salting is skipped if
    Spark can use broadcast joins instead.

    Counts are estimated from a sample, which affects the salting but never the result. For sides
    that are expensive to compute, pass ``samples``: the same sides built from ``thinned`` inputs.
    Sides from one table can share a sample whose ``SIDE`` column holds the zero-based side index.
    """
    if how not in _MANY_TO_MANY_JOINS:
        raise ValueError(
            f"a many-to-many join must be one of {_MANY_TO_MANY_JOINS}, got {how!r}"
        )

    def join_sides(dfs: Sequence[DataFrame], *on: str) -> DataFrame:
        return reduce(lambda left, right: left.join(right, list(on), how), dfs)

    # A full join shuffles its first side too, however small the others are.
    if all(map(fits_broadcast, sides if how == "full" else sides[1:])):
        return join_sides(sides, *keys)

    work_per_key = _estimate_work_per_key(
        samples or [*map(thinned, sides)], keys, len(sides)
    )
    total_work = work_per_key.agg(F.sum(greatest("_work", "_rows"))).scalar()
    hot_keys = stage(
        _find_skewed_groups(work_per_key, total_work).drop("_rows"), "hot-keys"
    )
    if hot_keys.isEmpty():
        return join_sides(sides, *keys)
    hot_keys = broadcast(hot_keys)
    replica_flags = [f"_copy_{index}" for index in range(len(sides))]

    def add_salt(index: int, side: DataFrame) -> DataFrame:
        is_replica = (col("_largest") != index).eqNullSafe(True)
        salts = when(is_replica, _all_salts()).otherwise(array(_row_salt(side.columns)))
        return side.join(hot_keys, list(keys), "left").select(
            *side.columns,
            is_replica.alias(replica_flags[index]),
            explode(salts).alias("_salt"),
        )

    joined = join_sides(
        [add_salt(*indexed_side) for indexed_side in enumerate(sides)], *keys, "_salt"
    )
    # If the salted side has no row for a salt, an outer join emits the replicas as unmatched rows.
    only_replicas = least(*replica_flags)
    return joined.filter(~only_replicas).drop("_salt", *replica_flags)


def thinned(rows: DataFrame) -> DataFrame:
    """Return the sample that ``many_to_many_join`` uses to estimate row counts per key."""
    return rows.sample(SAMPLE_SHARE, seed=0)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes)) <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def exceeds_broadcast_limit(stored_df: DataFrame) -> bool:
    """Return whether a stored table has more than ``MAX_BROADCAST_ROWS`` rows.

    Spark estimates size from the files, where ids and repeated hashes compress to a few bytes per
    row. In a broadcast they take over a hundred.
    """
    return stored_df.count() > MAX_BROADCAST_ROWS


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches the hot keys in ``rows``, including null keys.

    Keys are counted per hash bucket, so it also matches keys that share a bucket with a hot key.
    Every other key has at most a quarter of the rows of an average shuffle partition.
    """
    bucket = pmod(xxhash64(*keys), _salt_count(rows) * _BUCKETS_PER_SALT)
    bucket_counts = rows.groupBy(bucket.alias("_bucket")).agg(
        F.count("*").alias("_work")
    )
    bucket_counts = stage(bucket_counts, "key-counts")
    hot_buckets = _find_skewed_groups(
        bucket_counts, bucket_counts.agg(F.sum("_work")).scalar()
    )
    return bucket.isin(
        [bucket_id for (bucket_id,) in hot_buckets.select("_bucket").collect()]
    )


def _estimate_work_per_key(
    samples: Sequence[DataFrame], keys: Sequence[str], side_count: int
) -> DataFrame:
    """Estimate each sampled key's input and output row counts and the index of its largest side.

    A key's first sampled row on each side is not scaled up, so sampling alone cannot make it hot.
    """
    tagged_samples = [
        sample if SIDE in sample.columns else sample.withColumn(SIDE, lit(index))
        for index, sample in enumerate(samples)
    ]
    sampled_keys = union_by_name(
        *[sample.select(*keys, SIDE) for sample in tagged_samples]
    )
    # Derive all columns from the same counts so that different projections reuse one shuffle.
    counts = [count_if(col(SIDE) == index) for index in range(side_count)]
    return sampled_keys.groupBy(*keys).agg(
        (sum(counts) / SAMPLE_SHARE).alias("_rows"),
        prod(1 + greatest(count - 1, lit(0)) / SAMPLE_SHARE for count in counts).alias(
            "_work"
        ),
        (array_position(array(*counts), greatest(*counts)) - 1).alias("_largest"),
    )


def _salt_count(rows: DataFrame) -> int:
    return (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALTS_PER_PARTITION
    )


def _find_skewed_groups(groups: DataFrame, total_work: Column) -> DataFrame:
    """Return the groups that need more than one salt, with the number needed in ``_slices``.

    There are always fewer such groups than the total salt count, regardless of data size, so the
    result is safe to broadcast.
    """
    work_per_salt = total_work / _salt_count(groups)
    salt_counts = groups.withColumn("_slices", ceil(col("_work") / work_per_salt))
    return salt_counts.filter(col("_slices") > 1).drop("_work")


def _row_salt(spread_by: Sequence[str]) -> Column:
    """Compute a row's salt, including the partition id in the hash to spread exact duplicates.

    The salt does not depend on randomness or row order, so a retried task assigns the same salts.
    """
    return pmod(xxhash64(*spread_by, spark_partition_id()), coalesce("_slices", lit(1)))


def _all_salts() -> Column:
    return sequence(lit(0), coalesce("_slices", lit(1)) - 1)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key on or before its date.

    ``history`` has one row per key and date. Both sides are unioned and shuffled once, and history
    values are forward-filled per key. Hot keys are salted, with their history replicated for each
    salt. Rows with a null key or date are kept and get null history values.
    """
    left_cols = [name for name in rows.columns if name not in (key, date_col)]
    history_cols = [name for name in history.columns if name not in (key, date_col)]

    def forward_fill(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        # Unioned rows are wider than a join's inputs, so use more partitions to keep sorts small.
        timeline = union_by_name(left, right).repartition(_salt_count(rows), *on)
        is_left_row = isnull("_known")
        date_window = Window.partitionBy(*on).orderBy(date_col, is_left_row)
        running_window = date_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest = last("_known", ignorenulls=True).over(running_window)
        return (
            timeline.withColumn(
                "_answer", when(isnotnull(key) & isnotnull(date_col), latest)
            )
            .filter(is_left_row)
            .select(key, date_col, *left_cols, "_answer.*")
        )

    packed_history = history.select(
        key, date_col, struct(*history_cols).alias("_known")
    )
    return skew_join(
        rows, packed_history, [key], "left", spread_by=spread_by, join_with=forward_fill
    )
