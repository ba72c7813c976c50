"""Test the generic operators against brute-force results on skewed inputs."""

from collections import Counter, defaultdict
from decimal import Decimal
from functools import reduce
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from recoup.operators.components import find_connected_components
from recoup.operators.frames import rename_columns, shuffle_and_sort
from recoup.operators.joins import as_of_join, skew_join, has_hot_key, many_to_many_join
from recoup.operators.quantiles import exact_quantiles
from recoup.operators.running import BLOCK, add_running_columns, assign_range_blocks
from recoup.operators.similar_sets import join_on_prefixes, find_similar_sets
from recoup.operators.spelling import find_nearest_words
from recoup.operators.winners import earliest_per_key, top_row_per_key
from tests.support.compare import assert_same_rows, sort_rows, collect_sorted_rows
from tests.support.plans import (
    get_max_task_row_share,
    get_physical_plan,
    count_shuffles,
)


def make_skewed_rows(count: int) -> list[tuple]:
    """Return (key, id, value) rows, two thirds sharing one key. Keys and values can be null."""
    rng = Random(3)
    keys = ["hot"] * 8 + ["a", "b", "z", None]
    return [
        (rng.choice(keys), n, rng.choice([None, -4, 0, 7, n])) for n in range(count)
    ]


@pytest.fixture
def skewed(spark_at_scale):
    return spark_at_scale.createDataFrame(
        make_skewed_rows(600), "key string, id int, value int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark_at_scale, skewed, how):
    lookup_df = spark_at_scale.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
        "key string, found int",
    )
    joined_df = skew_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_all_partitions(spark_at_scale, skewed):
    lookup_df = spark_at_scale.createDataFrame([("hot", 1)], "key string, found int")
    joined_df = skew_join(skewed, lookup_df, ["key"], spread_by=["id"])
    partition_sizes = Counter(
        pid for (pid,) in joined_df.select(spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 3


def test_skew_join_skips_salting_for_uniform_keys(spark_at_scale):
    df = spark_at_scale.range(1000)
    joined_df = skew_join(
        df, spark_at_scale.range(0, 2000, 2), ["id"], spread_by=["id"]
    )
    assert "_salt" not in get_physical_plan(joined_df) and joined_df.count() == 500


def test_skew_join_distributes_duplicate_rows(spark_at_scale):
    duplicates_df = spark_at_scale.range(0, 600, 1, 30).select(
        expr("id div 600").alias("key")
    )
    lookup_df = spark_at_scale.createDataFrame([(0, 1)], "key bigint, found int")
    assert (
        get_max_task_row_share(
            skew_join(duplicates_df, lookup_df, ["key"], spread_by=["key"])
        )
        < 0.7
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("side_count", [2, 3])
def test_many_to_many_join_matches_standard_join(
    spark_at_scale, monkeypatch, how, side_count
):
    """Use far more salt buckets than rows, so most keys are salted and most buckets stay empty.

    The sample includes most rows but still misestimates the frequency of some keys.
    """
    monkeypatch.setattr("recoup.operators.joins.SAMPLE_SHARE", 0.8)
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "100")
    sizes_by_key = {None: (2, 2, 2), **dict(enumerate(product([0, 1, 4], repeat=3)))}
    input_dfs = [
        session.createDataFrame(
            [
                (key, n % 3 or None)
                for key, sizes in sizes_by_key.items()
                for n in range(sizes[i])
            ],
            f"key int, value_{i} int",
        )
        for i in range(side_count)
    ]
    expected_df = reduce(lambda left, right: left.join(right, "key", how), input_dfs)
    assert collect_sorted_rows(
        many_to_many_join(input_dfs, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_many_to_many_join_skips_salting_for_uniform_keys(spark_at_scale):
    joined_df = many_to_many_join([spark_at_scale.range(5000)] * 3, ["id"])
    assert "_salt" not in get_physical_plan(joined_df) and joined_df.count() == 5000


def test_many_to_many_join_rejects_left_anti_join(skewed):
    with pytest.raises(ValueError, match="must be one of"):
        many_to_many_join([skewed, skewed], ["key"], "left_anti")


def test_skew_join_rejects_join_types_that_would_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="must be one of"):
        skew_join(skewed, skewed, ["key"], "full", spread_by=["id"])


def test_as_of_join_matches_latest_row_on_or_before_date(spark_at_scale):
    history_df = spark_at_scale.createDataFrame(
        [("a", 2, "old"), ("a", 5, None), ("a", 7, "new")],
        "key string, day int, known string",
    )
    left_rows = [("a", 1), ("a", 2), ("a", 4), ("a", 4), ("a", 6), ("a", 99), ("b", 9)]
    left_df = spark_at_scale.createDataFrame(left_rows, "key string, day int")
    expected = [None, "old", "old", "old", None, "new", None]
    joined_df = as_of_join(left_df, history_df, "key", "day", spread_by=["day"])
    assert collect_sorted_rows(joined_df) == [
        (*row, value) for row, value in zip(left_rows, expected)
    ]


def test_as_of_join_uses_one_shuffle(spark_at_scale):
    left_df = spark_at_scale.range(1000).selectExpr("id AS key", "5 AS day")
    history_df = spark_at_scale.range(1000).selectExpr(
        "id AS key", "3 AS day", "-id AS known"
    )
    joined_df = as_of_join(left_df, history_df, "key", "day", spread_by=["day"])
    assert count_shuffles(joined_df) == 1
    assert collect_sorted_rows(joined_df) == [(key, 5, -key) for key in range(1000)]


def test_as_of_join_preserves_nulls_and_duplicates_and_handles_empty_inputs(
    spark_at_scale,
):
    history_rows = [("a", 2, "dated"), ("a", None, "undated"), (None, 2, "of no key")]
    history_df = spark_at_scale.createDataFrame(
        history_rows, "key string, day int, known string"
    )
    left_rows = [(1, None, 2), (2, "a", None), (3, "a", 1), (4, "a", 2), (4, "a", 2)]
    left_df = spark_at_scale.createDataFrame(left_rows, "id int, key string, day int")

    def run_join(left_df, history_df) -> list[tuple]:
        return collect_sorted_rows(
            as_of_join(left_df, history_df, "key", "day", spread_by=["id"])
        )

    base_rows = [(key, day, row_id) for row_id, key, day in left_rows]
    expected = [None, None, "undated", "dated", "dated"]
    assert run_join(left_df, history_df) == [
        (*row, value) for row, value in zip(base_rows, expected)
    ]
    assert run_join(left_df, history_df.limit(0)) == [(*row, None) for row in base_rows]
    assert run_join(left_df.limit(0), history_df) == []


def test_as_of_join_distributes_rows_with_same_key_and_day(spark_at_scale):
    left_df = spark_at_scale.range(600).selectExpr(
        "id div 600 AS key", "5 AS day", "id"
    )
    history_rows = [(0, 4, 40), (0, 6, 60)]
    history_df = spark_at_scale.createDataFrame(
        history_rows, "key bigint, day int, known int"
    )
    joined_df = as_of_join(left_df, history_df, "key", "day", spread_by=["id"])
    assert collect_sorted_rows(joined_df) == [
        (0, 5, row_id, 40) for row_id in range(600)
    ]
    assert get_max_task_row_share(joined_df) < 0.5


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_continue_across_block_boundaries(skewed, keys):
    blocks_df = assign_range_blocks(skewed, [*keys, "id"])
    assert blocks_df.filter("key = 'hot'").select(BLOCK).distinct().count() > 1
    running_df = add_running_columns(
        blocks_df,
        keys,
        ["id"],
        totals={"number": lit(1), "total": col("value")},
        previous={"before": col("value")},
    )

    values_by_key, expected = defaultdict(list), []
    for key, row_id, value in make_skewed_rows(600):
        values = values_by_key[key if keys else None]
        previous_value = values[-1] if values else None
        values.append(value)
        non_null = [value for value in values if value is not None]
        expected.append(
            (row_id, len(values), sum(non_null) if non_null else None, previous_value)
        )
    assert (
        collect_sorted_rows(running_df, "id", "number", "total", "before") == expected
    )


def test_exact_quantiles_interpolate_like_numpy(skewed):
    counts_df = skewed.dropna(subset=["value"]).groupBy("key", "value").count()
    fractions = {"lowest": 0.0, "low": 0.25, "high": 0.9, "highest": 1.0}
    groups = defaultdict(list)
    for key, _, value in make_skewed_rows(600):
        if value is not None:
            groups[key].append(value)
    assert_same_rows(
        collect_sorted_rows(
            exact_quantiles(counts_df, ["key"], "value", "count", fractions)
        ),
        [
            (key, *np.quantile(values, list(fractions.values())))
            for key, values in groups.items()
        ],
    )


def test_exact_quantiles_use_one_shuffle_for_small_groups(spark_at_scale):
    counts_df = spark_at_scale.range(1000).selectExpr(
        "id div 2 AS key", "id AS value", "1 AS count"
    )
    medians_df = exact_quantiles(counts_df, ["key"], "value", "count", {"median": 0.5})
    assert count_shuffles(medians_df) == 1
    assert collect_sorted_rows(medians_df) == [
        (key, 2 * key + 0.5) for key in range(500)
    ]


@pytest.mark.parametrize("large_key", [None, 7])
def test_exact_quantiles_handle_mixed_large_and_small_groups(spark_at_scale, large_key):
    groups = {key: [5, 5, 9, n] for n, key in enumerate([None, *range(100)])}
    groups[large_key] = [*range(300), 11, 11]
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = spark_at_scale.createDataFrame(rows, "key int, value int")
    counts_df = df.groupBy("key", "value").count()
    hot_keys = collect_sorted_rows(
        counts_df.filter(has_hot_key(counts_df, ["key"])).select("key").distinct()
    )
    assert (large_key,) in hot_keys and len(hot_keys) < 10

    result_df = exact_quantiles(
        counts_df, ["key"], "value", "count", {"high": 0.75}, F.sum("count")
    )
    expected = [
        (key, np.quantile(group, 0.75), len(group)) for key, group in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_exact_quantiles_return_no_rows_for_empty_input(spark_at_scale):
    counts_df = spark_at_scale.createDataFrame([], "key int, value int, count bigint")
    assert exact_quantiles(
        counts_df, ["key"], "value", "count", {"median": 0.5}
    ).isEmpty()


def test_earliest_and_top_row_per_key_rank_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", 5, 3), ("a", 5, 2), ("b", None, 9), ("b", None, None)],
        "key string, first int, second int",
    )
    order_by = ["first", "second"]
    assert collect_sorted_rows(earliest_per_key(df, ["key"], order_by)) == [
        ("a", 5, 2),
        ("b", None, 9),
    ]
    assert collect_sorted_rows(top_row_per_key(df, ["key"], order_by)) == [
        ("a", 5, 3),
        ("b", None, 9),
    ]


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = Random(5).sample(range(100, 300), 200)
    star, cycle = list(range(1000, 1300)), [7, 8, 9]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], node) for node in star],
        (7, 8),
        (8, 9),
        (9, 7),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame([*edges, (8, 7), (1, 1)], "near int, far int")
    )
    assert collect_sorted_rows(roots_df) == sort_rows(
        (node, min(nodes))
        for nodes in (chain, star, cycle)
        for node in nodes
        if node != min(nodes)
    )


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    return min(
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_find_nearest_words_matches_within_edit_distance_one(spark):
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product("ab😀", repeat=size)
    ]
    words = Random(2).sample(texts[1:], 14)
    expected = []
    for text in texts:
        distance = min(edit_distance(text, word) for word in words)
        nearest = [word for word in words if edit_distance(text, word) == distance]
        if distance <= 1:
            expected.append((text, distance, min(nearest), len(nearest)))
    result_df = find_nearest_words(
        *[spark.createDataFrame(items, "string") for items in (texts, words)]
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_find_nearest_words_handles_max_cell_length_without_truncation(spark):
    word = "".join(Random(6).choices("abcdefgh", k=32_767))
    texts = [word[:-1] + "z", word[:-2] + "zz"]
    result_df = find_nearest_words(
        *[spark.createDataFrame(items, "string") for items in (texts, [word])]
    )
    assert collect_sorted_rows(result_df) == [(texts[0], 1, word, 1)]


def test_prefix_join_distributes_frequent_element_pairs_across_partitions(
    spark_at_scale,
):
    """One element appears in only 2% of the rows but produces nearly all of the pairs."""
    element = when(col("id") % 50 == 0, -1).otherwise(col("id"))
    prefixes_df = spark_at_scale.range(100_000).select(element, "id", lit(10))
    pairs_df = join_on_prefixes(prefixes_df, Decimal("0.8"))
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 1999 // 2 and max(
        partition_sizes
    ) < 0.6 * sum(partition_sizes)


@pytest.mark.parametrize("threshold", [Decimal("0.5"), Decimal("0.8")])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    rng = Random(4)
    sets = {
        set_id: {"everywhere", *rng.sample("abcdefg", set_id % 7)}
        for set_id in range(50)
    }
    members = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(members * 2, "set int, element string"), threshold
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [
            (a, b, overlap, overlap / union)
            for a, b, overlap, union in overlaps
            if overlap >= union * threshold
        ],
    )


def test_rename_columns_applies_renames_simultaneously(spark):
    df = spark.createDataFrame([(900, 300)], ["金额", "金额.1"])
    mapping = {"金额.1": "金额", "金额": "total", "absent": "ignored"}
    assert rename_columns(df, mapping).first().asDict() == {"total": 900, "金额": 300}


def test_shuffle_and_sort_orders_rows_across_partitions(skewed):
    assert list(
        map(tuple, shuffle_and_sort(skewed, "key", "id").collect())
    ) == collect_sorted_rows(skewed)
