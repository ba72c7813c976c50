"""Exact set similarity join that avoids an all-pairs comparison.

Uses prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). With each set's elements sorted by ascending frequency, two similar sets must
share an element in their prefixes, so very common elements do not generate candidate pairs.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    xxhash64,
)

from recoup.operators.frames import union_by_name
from recoup.operators.joins import skew_join, many_to_many_join
from recoup.operators.running import add_running_columns, assign_range_blocks
from recoup.workspace import stage


def find_similar_sets(members: DataFrame, threshold: Decimal) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` has ``set`` and ``element`` columns; duplicate rows are ignored. The result has
    ``set_a`` < ``set_b``, the number of ``shared`` elements, and their ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    members = stage(members.select("set", "element").distinct(), "members")
    set_mapping = stage(_group_identical_sets(members), "copies")
    canonical_sets = set_mapping.filter(col("set") == col("original")).select(
        "set", "size"
    )
    shared_members = _find_shared_members(members, canonical_sets)
    overlaps = _count_overlaps(
        _find_candidate_pairs(shared_members, threshold).distinct(), shared_members
    )
    similar_pairs = overlaps.filter(col("shared") >= col("either") * threshold)
    return _expand_to_duplicates(similar_pairs, canonical_sets, set_mapping)


def _group_identical_sets(members: DataFrame) -> DataFrame:
    """Map each set to its size and canonical set, so that duplicates are searched only once.

    The canonical set is the one with the smallest id among identical sets.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "element")) for seed in range(3)]
    sets = members.groupBy("set").agg(
        count("*").alias("size"), array(*hashes).alias("digest")
    )
    canonical_ids = sets.groupBy("size", "digest").agg(F.min("set").alias("original"))
    return skew_join(sets, canonical_ids, ["size", "digest"], spread_by=["set"]).drop(
        "digest"
    )


def _find_shared_members(members: DataFrame, canonical_sets: DataFrame) -> DataFrame:
    """Return the members that occur in more than one canonical set.

    The result is range-partitioned into blocks by set and descending element frequency.
    """
    canonical_members = skew_join(
        members, canonical_sets, ["set"], spread_by=["element"]
    )
    frequencies = canonical_members.groupBy("element").agg(
        count("*").alias("frequency")
    )
    shared_elements = frequencies.filter(col("frequency") > 1)
    shared_members = skew_join(
        canonical_members, shared_elements, ["element"], spread_by=["set"]
    )
    return assign_range_blocks(shared_members, ["set", -col("frequency"), "element"])


def _find_candidate_pairs(shared_members: DataFrame, threshold: Decimal) -> DataFrame:
    """Find pairs of sets that share a prefix element and pass the size filter.

    A set's prefix excludes its n - 1 most frequent elements, where n is the minimum overlap needed.
    """
    ranked = add_running_columns(
        shared_members,
        ["set"],
        [-col("frequency"), "element"],
        totals={"from_commonest": lit(1)},
    )
    prefixes = ranked.filter(col("from_commonest") >= col("size") * threshold)
    return join_on_prefixes(
        stage(prefixes.select("element", "set", "size"), "prefixes"), threshold
    )


def join_on_prefixes(prefixes: DataFrame, threshold: Decimal) -> DataFrame:
    """Return (set_a, set_b, sizes) for each prefix element shared by two sets of compatible size.

    An element in k prefixes produces k^2 pairs, so the self-join is salted according to that cost.
    """
    sides = [prefixes.toDF("element", f"set_{side}", f"size_{side}") for side in "ab"]
    size_filter = least("size_a", "size_b") >= greatest("size_a", "size_b") * threshold
    pairs = many_to_many_join(sides, ["element"])
    pairs = pairs.filter((col("set_a") < col("set_b")) & size_filter)
    return pairs.select(
        "set_a", "set_b", (col("size_a") + col("size_b")).alias("sizes")
    )


def _count_overlaps(candidates: DataFrame, shared_members: DataFrame) -> DataFrame:
    """Compute the intersection and union sizes of each candidate pair."""
    elements = shared_members.select("set", "element")
    sides = [elements.toDF("set_a", "element"), stage(candidates, "candidates")]
    candidate_elements = many_to_many_join(sides, ["set_a"])
    return (
        candidate_elements.join(elements.toDF("set_b", "element"), ["set_b", "element"])
        .groupBy("set_a", "set_b", "sizes")
        .agg(count("*").alias("shared"))
        .select(
            "set_a", "set_b", "shared", (col("sizes") - col("shared")).alias("either")
        )
    )


def _expand_to_duplicates(
    pairs: DataFrame, canonical_sets: DataFrame, set_mapping: DataFrame
) -> DataFrame:
    """Expand matches between canonical sets, including self-matches, to all of their duplicates."""
    matches = union_by_name(
        pairs, canonical_sets.select("set", "set", "size", "size").toDF(*pairs.columns)
    )
    for side in ("a", "b"):
        side_mapping = set_mapping.select(
            col("original").alias(f"set_{side}"), col("set").alias(side)
        )
        matches = skew_join(side_mapping, matches, [f"set_{side}"], spread_by=[side])
    is_unique_pair = (col("set_a") != col("set_b")) | (col("a") < col("b"))
    return matches.filter(is_unique_pair).select(
        least("a", "b").alias("set_a"),
        greatest("a", "b").alias("set_b"),
        "shared",
        (col("shared") / col("either")).alias("similarity"),
    )
