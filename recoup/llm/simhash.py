"""Near-duplicate detection with SimHash, using deletion-variant signatures for an exact search.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment
differs in at most one bit. Each distinct segment value is indexed under its variants with one bit
masked, and an equi-join on the variants pairs the values that are one bit apart (Zhang et al.,
"HmSearch", 2013). A variant belongs to at most two values, so that join has no hot keys.

Fingerprints that share a segment value, or have either of two paired values, form a candidate
bucket called a cell, and are only compared within it. A cell too large for one task is split
recursively on the bits outside its segment. Each cell emits a spanning forest of its matches
rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.texts import limit_arrow_batch_size, map_texts
from recoup.operators.components import find_connected_components
from recoup.operators.frames import union_by_name
from recoup.operators.joins import skew_join, exceeds_broadcast_limit
from recoup.workspace import stage

FINGERPRINT_BITS = 64
SEED = 42

_SHINGLES_PER_STEP = 1 << 16
_NULL_ID_SENTINEL = 2**63 - 1
_NODE_TYPE = "struct<first_id: long, fingerprint: long>"


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles. A text shorter than one shingle is treated as a
    single shingle, and a text with no words hashes to 0.
    """
    words = text.encode().lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    total = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), ">u8")):
        votes += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        total += len(chunk)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_limit: int = 2048,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null, empty and blank texts have fingerprint 0
    and are matched like any other. Duplicate rows are preserved. A row with a null ``doc_id`` is
    still grouped, and ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input produces empty output.

    ``cell_limit`` caps the number of fingerprints that a task compares pairwise. It affects the
    query plan but not the result.
    """
    groups = _assign_components(docs, shingle_words, max_distance, cell_limit)
    component_id = nullif("root.first_id", lit(_NULL_ID_SENTINEL))
    return groups.select(
        "identity.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_limit: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last.
    """
    groups = _assign_components(docs, shingle_words, max_distance, cell_limit)
    sort_key = struct(isnull("identity.doc_id").alias("lacks_id"), "identity")
    keys_to_keep = groups.groupBy("root").agg(
        to_json(F.min(sort_key)["identity"]).alias("key")
    )
    # A plain string key lets the window and the join share one shuffle of the texts.
    keyed = stash_columns(docs, key=to_json(_row_identity()))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed.withColumn("copy", row_number).filter("copy = 1")
    return restore_columns(deduplicated.join(keys_to_keep, "key", "left_semi"), docs)


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, cell_limit: int
) -> DataFrame:
    """Return edges (a, b) with the same components as all ``node`` pairs within the distance."""
    if not 0 <= max_distance < FINGERPRINT_BITS or cell_limit < 2:
        raise ValueError(
            f"need a distance below {FINGERPRINT_BITS} bits and cells of at least 2"
        )
    num_segments = max_distance // 2 + 1
    members = nodes.select(
        "node", lit(0).alias("cell"), col("node.fingerprint").alias("bits")
    )
    width, edge_dfs = FINGERPRINT_BITS, []
    while True:
        cells = stage(_cells(members, width, num_segments), "cells")
        width -= width // num_segments
        # With fewer bits left than segments, the remaining bits already bound the cell size.
        is_oversized = (col("size") > cell_limit) & lit(width >= num_segments)
        edge_dfs.append(_verify_candidates(cells.filter(~is_oversized), max_distance))
        members = cells.filter(is_oversized)
        if members.isEmpty():
            return union_by_name(*edge_dfs)


def _row_identity() -> Column:
    """Build a (doc_id, text_hash) key that distinguishes rows with null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_limit: int
) -> DataFrame:
    """Return (identity, fingerprint, root) per row. Equal fingerprints are searched as one node."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    simhash = map_texts(lambda text: fingerprint(text, shingle_words), "long", "text")
    fingerprints = docs.select(
        _row_identity().alias("identity"), simhash.alias("fingerprint")
    )
    fingerprints = stage(fingerprints, "fingerprints")

    first_id = coalesce(F.min("identity.doc_id"), lit(_NULL_ID_SENTINEL)).alias(
        "first_id"
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        struct(first_id, "fingerprint").alias("node")
    )
    nodes = stage(nodes, "nodes")
    roots = find_connected_components(
        find_spanning_edges(nodes, max_distance, cell_limit)
    )
    root = coalesce("root", "node").alias("root")
    labels = nodes.join(roots.hint("merge"), "node", "left").select("fingerprint", root)
    return skew_join(
        fingerprints, labels, ["fingerprint"], spread_by=["identity"], shuffle=True
    )


def _cells(members: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Subdivide each cell, returning (node, cell, size, bits) with the bits left to search."""
    boundaries = [width * i // num_segments for i in range(num_segments + 1)]
    segment_cols = [
        _segment(i, *bounds) for i, bounds in enumerate(pairwise(boundaries))
    ]
    segments = members.select("node", inline(array(*segment_cols)))
    value_counts = segments.groupBy("segment", "value", "width").agg(
        F.count("*").alias("size")
    )

    wildcard = expr("shiftleft(1L, position)")
    variants = value_counts.withColumn(
        "position", explode(sequence(lit(0), col("width") - 1))
    )
    variants = variants.select(
        "segment",
        "position",
        col("value").bitwiseOR(wildcard).alias("variant"),
        "value",
        "size",
    )
    is_set = col("value") == col("variant")
    ones = variants.filter(is_set).drop("value").withColumnRenamed("size", "other_size")
    # Spark estimates one variant per value, not per bit, and would broadcast millions of rows.
    zeros = variants.filter(~is_set).hint("merge")
    one_bit_apart = zeros.join(ones, ["segment", "position", "variant"])
    near_match_cells = one_bit_apart.select(
        "segment",
        explode(array("value", "variant")).alias("value"),
        xxhash64("segment", "variant", "position").alias("cell"),
        (col("size") + col("other_size")).alias("size"),
    )
    exact_match_cells = value_counts.filter("size > 1").select(
        "segment", "value", xxhash64("segment", "value").alias("cell"), "size"
    )
    cells = stage(union_by_name(exact_match_cells, near_match_cells), "segment-cells")
    needs_shuffle = exceeds_broadcast_limit(cells)
    assignments = skew_join(
        segments, cells, ["segment", "value"], spread_by=["node"], shuffle=needs_shuffle
    )
    return assignments.select("node", "cell", "size", col("rest").alias("bits"))


def _segment(number: int, low: int, high: int) -> Column:
    """Extract bits ``[low, high)`` as ``value`` and pack the remaining bits into ``rest``."""

    def low_bits(bits: Column, count: int) -> Column:
        return bits if count == FINGERPRINT_BITS else bits.bitwiseAND((1 << count) - 1)

    bits = col("bits")
    high_bits = shiftrightunsigned(bits, high) if high < FINGERPRINT_BITS else lit(0)
    return struct(
        xxhash64("cell", lit(number)).alias("segment"),
        low_bits(shiftrightunsigned(bits, low), high - low).alias("value"),
        lit(high - low).alias("width"),
        low_bits(bits, low).bitwiseOR(shiftleft(high_bits, low)).alias("rest"),
    )


def _verify_candidates(cells: DataFrame, max_distance: int) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["nodes"].flatten()
            fingerprints = nodes.field("fingerprint").to_numpy().view(np.uint64)
            ends = np.cumsum(batch["nodes"].value_lengths().to_numpy()).tolist()
            roots = np.concatenate(
                [
                    a + _find_component_roots(fingerprints[a:b], max_distance)
                    for a, b in pairwise([0, *ends])
                ]
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": nodes.take(non_roots), "b": nodes.take(roots[non_roots])}
            )

    nodes_by_cell = cells.groupBy("cell").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    return nodes_by_cell.select("nodes").mapInArrow(
        verify, f"a {_NODE_TYPE}, b {_NODE_TYPE}"
    )


def _find_component_roots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, len(fingerprints)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
