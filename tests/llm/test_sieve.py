"""Test that the Bloom filter gives the same membership results in Spark and Python."""

from itertools import compress

from recoup.llm.sieve import BloomFilter, bloom_filter_join
from tests.support.plans import get_physical_plan


def test_split_matches_python_membership_check(spark):
    values = ["", "漢字", *(f"key {n}" for n in range(3000))]
    bloom_filter = BloomFilter(
        spark.createDataFrame([*zip(values[:500])], "key string"), "key"
    )
    df = spark.createDataFrame([*zip([*values, None])], "key string")
    passed, rejected = (
        [row.key for row in split_df.collect()]
        for split_df in bloom_filter.split(df, "key")
    )
    assert (
        set(values[:500])
        <= set(passed) - {None}
        == set(compress(values, bloom_filter.passes(values)))
    )
    assert sorted(passed + rejected, key=str) == sorted([*values, None], key=str)


def test_bloom_filter_join_needs_no_python_worker(spark_at_scale):
    df = spark_at_scale.range(100).selectExpr("id", "string(id) AS key")
    lookup_df = spark_at_scale.range(0, 100, 10).selectExpr(
        "string(id) AS key", "id AS found"
    )
    joined_df = bloom_filter_join(df, lookup_df, "key", spread_by=["id"])
    assert "Python" not in get_physical_plan(joined_df)
    assert sorted((row.id, row.found) for row in joined_df.collect()) == [
        (n, None if n % 10 else n) for n in range(100)
    ]
