"""Audits of account handles: misspellings and aliases of the same account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from recoup.functions.columns import count_or_zero
from recoup.functions.money import sum_money
from recoup.functions.text import tidy_handle
from recoup.operators.components import find_connected_components
from recoup.operators.frames import union_by_name
from recoup.operators.joins import skew_join
from recoup.operators.spelling import find_nearest_words
from recoup.workspace import stage


def suggest_handles(deals: DataFrame, directory: DataFrame) -> DataFrame:
    """Suggest corrections for deal handles missing from the directory, using fuzzy matching."""
    known_handles = (
        directory.filter(col("account_id") != "").select("account_id").distinct()
    )
    unknown_handles = stage(
        deals.filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(count("*").alias("deal_count"), sum_money("amount").alias("amount"))
        .join(known_handles.withColumn("known", lit(True)), "account_id", "left")
        .filter(col("known").isNull())
        .withColumn("text", tidy_handle("account_id")),
        "unknown-handles",
    )
    matches = find_nearest_words(
        unknown_handles.select("text").distinct(), known_handles
    )
    return unknown_handles.join(matches, "text", "left").select(
        "account_id",
        "deal_count",
        "amount",
        col("word").alias("suggestion"),
        "distance",
        count_or_zero("word_count").alias("candidate_count"),
    )


def cluster_handles_by_name(directory: DataFrame, deals: DataFrame) -> DataFrame:
    """Cluster handles that are transitively connected by shared account names.

    Each handle gets an edge only to the smallest handle for each of its names, which yields the
    same connected components as linking every pair.
    """
    pair_cols = ["account_id", "account_name"]
    all_pairs = union_by_name(directory.select(*pair_cols), deals.select(*pair_cols))
    distinct_pairs = stage(
        all_pairs.filter(col("account_id") != "").distinct(), "sightings"
    )
    named_handles = distinct_pairs.filter(col("account_name") != "")
    min_handles = named_handles.groupBy("account_name").agg(
        F.min("account_id").alias("anchor")
    )
    edges = skew_join(
        named_handles, min_handles, ["account_name"], spread_by=["account_id"]
    )
    components = find_connected_components(edges.select("account_id", "anchor")).toDF(
        "account_id", "cluster_id"
    )

    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    candidates = union_by_name(
        distinct_pairs.select("account_id", col("account_id").alias("cluster_id")),
        cluster_sizes.withColumn("account_id", col("cluster_id")),
        skew_join(components, cluster_sizes, ["cluster_id"], spread_by=["account_id"]),
    )
    return candidates.groupBy("account_id").agg(
        F.min("cluster_id").alias("cluster_id"),
        coalesce(F.max("cluster_size"), lit(1)).alias("cluster_size"),
    )
