"""Helpers for applying Python functions to whole texts on executors, in batches of a few MB."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Kana and Han characters are written without spaces, so each counts as a separate word.
CJK_RANGES = "぀-ヿ㐀-鿿"
WORD = re.compile(f"[^\\W{CJK_RANGES}]+|[{CJK_RANGES}]")

_WORD_OR_SPACE = re.compile(f"{WORD.pattern}| ")


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    By default a batch can reach 64 MB, and each worker holds several copies outside the JVM heap.
    The setting is not restored, because DataFrames read it at execution time. Rows are never split.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_byte_slices(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` over a string or binary array. Values stay whole."""
    ends = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // target_bytes)) + 1
    return (
        slice(a, b)
        for a, b in pairwise([0, *boundaries.tolist(), len(values)])
        if a < b
    )


def index_word_occurrences(
    texts: list[str],
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of every occurrence.

    Each distinct whitespace-delimited token is processed in Python only once.
    """
    token_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    tokens = token_lists.flatten().dictionary_encode()
    matches = np.array(
        _WORD_OR_SPACE.findall(" ".join([*as_list(tokens.dictionary), ""])), object
    )
    is_space = matches == " "
    words = pa.array(matches[~is_space], pa.string()).dictionary_encode()
    offsets = np.append(0, np.cumsum(~is_space)[is_space])
    word_indices = pa.LargeListArray.from_arrays(offsets, words.indices).take(
        tokens.indices
    )
    text_indices = token_lists.value_parent_indices().to_numpy()[
        word_indices.value_parent_indices().to_numpy()
    ]
    return as_list(words.dictionary), word_indices.flatten().to_numpy(), text_indices


def as_list(texts: pa.Array) -> list[str]:
    """Convert to a list, avoiding ``to_pylist``'s Arrow scalars (slow for many short values)."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def release_memory() -> None:
    """Release freed memory to the OS so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    # The system pool trims the C heap, where Python and NumPy allocate their larger objects.
    pa.system_memory_pool().release_unused()


def map_text_slices(
    func: Callable[[list[str]], Sequence], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to batches of texts in an Arrow UDF, returning a ``return_type`` column."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_byte_slices(texts):
                yield pa.array(func(texts[row_slice].to_pylist()), arrow_type)
        release_memory()

    # The UDF is pure. Marking it nondeterministic only stops Spark re-evaluating it per filter.
    return arrow_udf(map_batches, return_type).asNondeterministic()(text_or_empty(text))


def map_texts(
    func: Callable[[str], object], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to each text, returning a ``return_type`` column."""
    return map_text_slices(lambda texts: [*map(func, texts)], return_type, text)


def summarize_texts(
    docs: DataFrame,
    summarize: Callable[[Iterator[list[str]]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Compute partial aggregates over the ``text`` column for the caller to merge.

    ``summarize`` receives one partition's texts in small batches and yields sets of result columns.
    """
    limit_arrow_batch_size(docs.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (batch.column(0) for batch in batches)
        chunks = (
            texts[row_slice].to_pylist()
            for texts in columns
            for row_slice in iter_byte_slices(texts)
        )
        for result in summarize(chunks):
            yield pa.record_batch(list(result), schema=arrow_schema)
        release_memory()

    return docs.select(text_or_empty("text").alias("text")).mapInArrow(
        summarize_partition, schema
    )


def deterministic_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the arguments to a uniform value in the open interval (0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    bits = shiftrightunsigned(xxhash64(lit(salt), lit(seed), *key_cols), 12)
    return (bits + 0.5) / 2.0**52
