"""A size-bounded Bloom filter for pre-filtering words or rows before an exact join."""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    expr,
    get,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from recoup.operators.frames import with_pushdown_barrier, union_by_name
from recoup.operators.joins import skew_join, fits_broadcast

MAX_WORDS = 1 << 22

_SPARK_HASH_SEED = 42
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


class BloomFilter:
    """A blocked Bloom filter over a string column, with no false negatives and few false positives.

    Each value sets four bits of one 64-bit word. The size is capped at ``MAX_WORDS`` words (32 MB),
    so the filter can always be broadcast. Past the cap, only the false positive rate grows.
    """

    def __init__(self, rows: DataFrame, column: str):
        words = np.zeros(min(2 * rows.count() + 1, MAX_WORDS), np.int64)
        word_idx, mask = _word_index_and_mask(len(words))
        hashes = rows.select(xxhash64(column).alias("_hash"))
        word_indices, masks = (
            hashes.groupBy(word_idx).agg(bit_or(mask)).toArrow().columns
        )
        words[word_indices.to_numpy()] = masks.to_numpy()
        self._words = rows.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def passes(self, values: Collection[str]) -> np.ndarray:
        """Return a boolean mask of the values that may be in the column."""
        words = self._words.value
        hashes = np.fromiter(
            map(xxh64_intdigest, values, repeat(_SPARK_HASH_SEED)), np.uint64
        )
        masks = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return words[(hashes >> _WORD_SHIFT) % len(words)] & masks == masks

    def split(self, rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        Uses native Spark expressions. A Python UDF would need its own worker per task, alongside
        the next step's worker, and both would retain their memory for the executor's lifetime.
        """
        words = self._words.value.view(np.int64)
        bitset = rows.sparkSession.createDataFrame(
            pa.table({"words": [words]})
        ).scalar()
        word_idx, mask = _word_index_and_mask(len(words))
        might_contain = get(bitset, word_idx.cast("int")).bitwiseAND(mask) == mask
        hashed_df = with_pushdown_barrier(
            rows.withColumn("_hash", xxhash64(column)), "_hash"
        )
        return hashed_df.filter(might_contain).drop("_hash"), hashed_df.filter(
            ~might_contain
        ).drop("_hash")


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Left join on a string key, optimised for a lookup table that matches few rows.

    If the lookup is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_key, "left")
    candidates_df, unmatched_df = BloomFilter(lookup, join_key).split(rows, join_key)
    return union_by_name(
        skew_join(candidates_df, lookup, [join_key], "left", spread_by=spread_by),
        unmatched_df,
    )


def _word_index_and_mask(n_words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for ``_hash`` in a filter of ``n_words`` words."""
    word_idx = shiftrightunsigned("_hash", _WORD_SHIFT) % n_words
    bits = [
        expr(f"shiftleft(1L, int(shiftright(_hash, {s}) & 63))") for s in _BIT_SHIFTS
    ]
    return word_idx, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
