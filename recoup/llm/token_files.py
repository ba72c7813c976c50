"""A compressed file format for token ids, with random access.

A corpus is a folder with two Parquet tables, so it works on any storage that Spark supports and
task retries leave no orphaned files:

* ``code`` (id, bits): the Huffman code length of every id that occurs, from corpus-wide counts.
  The codes are canonical, so the lengths determine them. This table is written last.
* ``shards``: the documents sorted by ``doc_id``, within each file and across file names. ``start``
  is the document's token offset in the corpus, and ``payload`` holds its ``n_tokens`` encoded ids.
  Each block of ``BLOCK_TOKENS`` ids can be decoded independently, starting from its bit offset in
  ``checkpoints``.
"""

from collections.abc import Iterator
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from recoup.llm.huffman import HuffmanCode, compute_code_lengths
from recoup.llm.id_ranges import (
    RangePartitioner,
    order_key,
    lookup_by_range,
    get_shuffle_partitions,
)
from recoup.llm.texts import iter_byte_slices
from recoup.llm.tokens import Vocabulary, as_id_array, with_tokens
from recoup.workspace import stage, staging_scope

BLOCK_TOKENS = 256

_CODE_SCHEMA = "id long, bits long"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, payload binary"
_SHARD_SCHEMA = f"start long, {_ENCODED_SCHEMA}"
_DECODED_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    max_code_bits: int = 18,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize the ``text`` of all ``docs`` and write the ids to a folder with no existing corpus.

    Null or empty text produces only the end id. Rows with a null ``doc_id`` sort first. Rows with
    the same ``doc_id`` are all written, ordered by the hash of their token ids, and may span files.
    Other columns are ignored, and empty input produces a readable empty corpus.

    Args:
        max_code_bits: Maximum code length. Caps the decoding table at ``2**max_code_bits`` entries.
        shard_tokens: Approximate maximum number of tokens per file.
    """
    spark = docs.sparkSession
    with staging_scope(spark):
        tokens = with_tokens(
            docs.select(col("doc_id").cast("long"), "text"), vocabulary
        )
        tokens = tokens.withColumn(
            "key", order_key("ids", monotonically_increasing_id())
        )
        tokens = stage(tokens.drop("text"), "tokens", compression="zstd")
        ids, counts = _count_ids(tokens)
        code_lengths = compute_code_lengths(counts, max_code_bits)
        num_shards = max(
            get_shuffle_partitions(docs), ceil(counts.sum() / shard_tokens)
        )
        shards = _sort_into_shards(
            _encode(tokens, ids, code_lengths), tokens, num_shards
        )
        shards.write.parquet(f"{folder}/shards", compression="uncompressed")
    code_table = spark.createDataFrame(
        pa.table({"id": ids, "bits": code_lengths}), _CODE_SCHEMA
    )
    code_table.coalesce(1).write.parquet(f"{folder}/code")


def read_tokens(
    spark: SparkSession, folder: str, first: int = 0, stop: int | None = None
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) per document, with ids as little-endian 32-bit integers.

    If ``first`` or ``stop`` is given, only tokens at corpus offsets ``[first, stop)`` are returned,
    and only the blocks that contain them are decoded.
    """
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{folder}/code").toArrow()
    ids = code_table["id"].to_numpy()
    code_lengths = code_table["bits"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(ids, code_lengths)
        for batch in batches:
            for row_slice in iter_byte_slices(batch["payload"]):
                yield _decode_batch(batch[row_slice], code)

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    if stop is not None:
        shards = shards.filter(col("start") < stop)
    begin = greatest(first - col("start"), lit(0))
    end = least(lit(stop).cast("long") - col("start"), "n_tokens")
    first_block = floor(begin / BLOCK_TOKENS)
    last_block = floor((end - 1) / BLOCK_TOKENS)
    checkpoints = F.slice("checkpoints", first_block + 1, last_block - first_block + 1)
    docs_in_range = shards.filter(begin < end).select(
        "doc_id",
        (col("start") + begin).alias("start"),
        (end - begin).alias("n_tokens"),
        (begin % BLOCK_TOKENS).alias("skip"),
        checkpoints.alias("checkpoints"),
        "payload",
    )
    return docs_in_range.mapInArrow(decode, _DECODED_SCHEMA)


def _count_ids(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted distinct ids and their counts. The vocabulary size bounds the result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for _, ids in _iter_id_slices(batches):
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    totals = (
        tokens.mapInArrow(count, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    table = totals.toArrow().sort_by("id")
    return table["id"].to_numpy(), table["n"].to_numpy()


def _encode(tokens: DataFrame, ids: np.ndarray, code_lengths: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(ids, code_lengths)
        for rows, token_ids in _iter_id_slices(batches):
            token_counts = rows["n_tokens"].to_numpy()
            data, bit_offsets = code.encode(token_ids, token_counts)
            offsets_by_doc = np.split(bit_offsets, np.cumsum(token_counts)[:-1])
            byte_offsets = [*(offsets[0] // 8 for offsets in offsets_by_doc), len(data)]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": token_counts,
                    "checkpoints": [
                        offsets[::BLOCK_TOKENS] - offsets[0]
                        for offsets in offsets_by_doc
                    ],
                    "payload": [
                        data[a:b] for a, b in zip(byte_offsets, byte_offsets[1:])
                    ],
                    "key": rows["key"],
                }
            )

    return tokens.mapInArrow(encode, f"{_ENCODED_SCHEMA}, key array<long>")


def _sort_into_shards(
    encoded: DataFrame, tokens: DataFrame, num_shards: int
) -> DataFrame:
    """Sort documents into shards and add ``start``: the shard's offset plus a running total."""
    partitioner = RangePartitioner(tokens, "key", num_shards)
    totals = dict(
        tokens.groupBy(partitioner.number.alias("shard")).sum("n_tokens").collect()
    )
    shard_offsets = accumulate(
        (totals.get(shard, 0) for shard in range(partitioner.count)), initial=0
    )

    shard_window = Window.partitionBy("shard").orderBy("key")
    running_total = F.sum("n_tokens").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = lookup_by_range([*shard_offsets], "shard") + running_total - col("n_tokens")
    partitioned = encoded.withColumn("shard", partitioner.number).repartitionById(
        partitioner.count, "shard"
    )
    return partitioned.select(start.alias("start"), *encoded.drop("key").columns)


def _iter_id_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_byte_slices(batch["ids"]):
            rows = batch[row_slice]
            n_tokens = rows["n_tokens"].to_numpy().sum()
            yield rows, as_id_array(b"".join(rows["ids"].to_pylist()), n_tokens)


def _decode_batch(batch: pa.RecordBatch, code: HuffmanCode) -> pa.RecordBatch:
    payloads = batch["payload"].to_pylist()
    skip_counts = batch["skip"].to_numpy()
    token_counts = skip_counts + batch["n_tokens"].to_numpy()
    block_counts = batch["checkpoints"].value_lengths().to_numpy()
    payload_offsets = 8 * np.cumsum([0, *map(len, payloads[:-1])])
    bit_offsets = batch["checkpoints"].flatten().to_numpy() + np.repeat(
        payload_offsets, block_counts
    )
    block_sizes = np.full(len(bit_offsets), BLOCK_TOKENS)
    block_sizes[np.cumsum(block_counts) - 1] = (token_counts - 1) % BLOCK_TOKENS + 1

    ids = code.decode(b"".join(payloads), bit_offsets, block_sizes).astype(
        "<u4", copy=False
    )
    ids_by_doc = np.split(ids, np.cumsum(token_counts)[:-1])
    trimmed_ids = [
        token_ids[skip:].tobytes() for token_ids, skip in zip(ids_by_doc, skip_counts)
    ]
    return batch.select(["doc_id", "start", "n_tokens"]).append_column(
        "ids", pa.array(trimmed_ids)
    )
