"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

Text is tokenized into lowercase words, so case, whitespace and punctuation are ignored. Each word
k-gram gets a rolling hash, and the minimum of each window of w hashes is selected along with its
position, with ties going to the rightmost. Two texts that share w + k - 1 consecutive words are
guaranteed to share a hash, and matches shorter than k words are never detected.

Uses only row-level built-in Spark expressions, with no shuffles or Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from recoup.functions.columns import as_column
from recoup.llm.texts import CJK_RANGES, text_or_empty

_WORD = f"[{CJK_RANGES}]|[\\p{{L}}\\p{{N}}&&[^{CJK_RANGES}]]++"


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: ``gram_words`` (k) words per gram, ``window`` (w) hashes per window."""

    gram_words: int = 5
    window: int = 8

    def __post_init__(self):
        if not 1 <= self.gram_words <= 64 or self.window < 1:
            raise ValueError(
                f"need 1 to 64 words per gram and a positive window, got {self}"
            )

    @property
    def guaranteed_words(self) -> int:
        """Minimum match length, in words, that is guaranteed to be detected."""
        return self.gram_words + self.window - 1


def with_fingerprints(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full text.

    Rows are processed independently, so IDs, duplicates and other columns have no effect. Empty
    input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text", config))


def fingerprint(
    text: Column | str, config: WinnowingConfig = WinnowingConfig()
) -> Column:
    """Return an array of (position, hash) structs, ordered by zero-based word position.

    Fewer than k words form a single gram, and fewer than w grams form a single window, so any text
    with at least one word gets a hash. Null text or text with no words has an empty fingerprint.
    """
    words = regexp_extract_all(lower(text_or_empty(text)), lit(_WORD), 0)
    hashes = rolling_hashes(
        transform(words, lambda word: xxhash64(word)), config.gram_words
    )
    return window_minima(hashes, config.window)


def rolling_hashes(values: Column, size: int) -> Column:
    """Compute the cyclic polynomial hash of every ``size`` consecutive values, or of all if fewer.

    Each step rotates the hash by one bit and XORs it with the next value. Spark has no array scan,
    so all positions are updated together, once per offset within the gram.
    """

    def update_hash(acc: Column, next_value: Column) -> Column:
        rotated = shiftleft(acc, 1).bitwiseOR(shiftrightunsigned(acc, 63))
        return coalesce(rotated.bitwiseXOR(next_value), acc)

    def hash_grams(values: Column) -> Column:
        gram_count = _window_count(values, size)
        hashes = F.slice(values, 1, gram_count)
        for offset in range(1, size):
            hashes = zip_with(
                hashes, F.slice(values, 1 + offset, gram_count), update_hash
            )
        return hashes

    return _let(values, hash_grams)


def window_minima(hashes: Column, window: int) -> Column:
    """Return the (position, hash) of each window's rightmost minimum, deduplicated by position."""

    def select_minima(hashes: Column, minima: Column) -> Column:
        def entry_if_new(min_hash: Column, start: Column) -> Column:
            # The selected position changes only if the minimum changes or the incoming hash ties it.
            is_new = ~min_hash.eqNullSafe(get(minima, start - 1))
            is_new |= min_hash == get(hashes, start + window - 1)
            indices = [start + offset for offset in reversed(range(window))]
            position = coalesce(*[when(get(hashes, i) == min_hash, i) for i in indices])
            return when(
                is_new, struct(position.alias("position"), min_hash.alias("hash"))
            )

        return array_compact(transform(minima, entry_if_new))

    return _let(
        hashes,
        lambda h: _let(_sliding_minimum(h, window), lambda m: select_minima(h, m)),
    )


def jaccard_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    left = as_column(first)["hash"]
    right = as_column(second)["hash"]
    intersection_size = F.size(array_intersect(left, right))
    union_size = F.size(array_union(left, right))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = transform(
        fingerprint, lambda e: concat_ws(":", e["position"], F.hex(e["hash"]))
    )
    return array_join(entries, ",")


def _sliding_minimum(values: Column, window: int) -> Column:
    """Compute the minimum of each sliding window, doubling the span covered on each pass."""

    def extend_span(minima: Column, step: int) -> Column:
        return _let(
            minima,
            lambda m: zip_with(
                m, F.slice(m, 1 + step, F.size(m)), lambda a, b: least(a, b)
            ),
        )

    minima, span = values, 1
    while span < window:
        step = min(span, window - span)
        minima, span = extend_span(minima, step), span + step
    return F.slice(minima, 1, _window_count(values, window))


def _window_count(values: Column, size: int) -> Column:
    return greatest(F.size(values) - (size - 1), lit(1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, making Spark evaluate ``value`` once instead of at each reference."""
    return transform(array(value), body)[0]
