"""Packing tokenized documents into training sequences of equal length and similar cost.

A training step waits for its slowest sequence, and attention cost is quadratic in document length.
Documents are therefore assigned longest first, each to the lowest-cost sequence that can still fit
it (Graham's longest-processing-time rule with a capacity constraint).

Documents are first chunked to the sequence length and hash-partitioned into pools of bounded size,
which are packed in parallel. The token ids are shuffled only once.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

from recoup.llm.id_ranges import get_shuffle_partitions
from recoup.llm.texts import text_or_empty
from recoup.llm.tokens import Vocabulary, as_id_array, make_slice_encoder

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
ID_BYTES = 4

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, copy long"
)
_POOL_SHIFT = _TASK_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Size limits and cost model for sequence packing.

    Attributes:
        capacity: Tokens per sequence.
        quadratic_cost: The cost of a token pair, relative to a cost of 1 per token. A transformer
            layer of width d takes about 24 d^2 operations per token and 4 d per pair.
        pool_size: The approximate maximum number of documents packed together. Padding totals less
            than one sequence per pool.
    """

    capacity: int = 2048
    quadratic_cost: float = 1 / (6 * 1024)
    pool_size: int = 2048

    def __post_init__(self):
        if self.capacity < 1 or self.pool_size < 1 or self.quadratic_cost < 0:
            raise ValueError(
                f"sizes must be positive and the cost not negative, got {self}"
            )

    def cost(self, length: int) -> float:
        """Estimate the compute cost of ``length`` tokens that attend to each other."""
        return length + self.quadratic_cost * length * length


class Placement(NamedTuple):
    """A slice of ``length`` tokens from an item, starting at offset ``skip``."""

    item: int
    skip: int
    length: int


@dataclass
class Bin:
    """A sequence that is being filled."""

    room: int
    cost: float = 0.0
    placements: list[Placement] = field(default_factory=list)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into one ``SEQUENCE_SCHEMA`` row per sequence.

    ``ids`` holds the token ids as little-endian 32-bit integers, without padding. ``pieces``
    records the document slice at each offset. Sequence ids are unique but not consecutive.

    Every token of every row belongs to exactly one piece. Null or empty text yields only the end
    token, a null ``doc_id`` stays null, and duplicate rows are each packed. Ties in length are
    broken by ``doc_id``. Other columns are ignored, and empty input produces no sequences.
    """
    # A token covers at least one byte, so this bounds the chunk count without tokenizing twice.
    max_chunks = floor(octet_length(text_or_empty("text")) / config.capacity) + 1
    n_pools = ceil((docs.agg(F.sum(max_chunks)).first()[0] or 1) / config.pool_size)

    chunks = _tokenize_and_chunk(docs, vocabulary, config.capacity)
    pool_id = pmod(xxhash64("doc_id", "start", "copy", "ids"), lit(n_pools))
    pooled = chunks.withColumn("pool", pool_id.cast("int"))
    # Pools are similar in size, so assigning them round-robin balances the load across tasks.
    pooled = pooled.repartitionById(min(n_pools, get_shuffle_partitions(docs)), "pool")
    schema = to_arrow_schema(DataType.fromDDL(SEQUENCE_SCHEMA))

    def pack_pool(rows: pa.Table) -> pa.Table:
        sort_keys = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        sequences = _build_sequences(rows.sort_by(sort_keys).to_pylist(), config)
        return pa.Table.from_pylist(list(sequences), schema)

    return pooled.groupBy("pool").applyInArrow(pack_pool, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with a CRC-32 checksum of its slice of the sequence's ids."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    ids = substring("ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES)
    checksum = crc32(ids).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def assign_to_bins(lengths: list[int], config: PackingConfig) -> list[Bin]:
    """Assign items, longest first, to the lowest-cost bin that fits, using the fewest bins.

    An item that fits in no bin is split: it fills the bin with the most free space, and the
    remainder is requeued.
    """
    bins = [Bin(config.capacity) for _ in range(ceil(sum(lengths) / config.capacity))]
    items = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapify(items)
    # Lengths never increase, so a bin that fits the current item also fits any later one.
    eligible_bins: list[tuple[float, int]] = []
    pending_bins = [(-config.capacity, bin_index) for bin_index in range(len(bins))]
    while items:
        neg_length, item, skip = heappop(items)
        while pending_bins and pending_bins[0][0] <= neg_length:
            _, bin_index = heappop(pending_bins)
            heappush(eligible_bins, (bins[bin_index].cost, bin_index))
        _, bin_index = heappop(eligible_bins or pending_bins)
        target_bin = bins[bin_index]
        length = min(-neg_length, target_bin.room)
        target_bin.placements.append(Placement(item, skip, length))
        target_bin.room -= length
        target_bin.cost += config.cost(length)
        if target_bin.room:
            heappush(pending_bins, (-target_bin.room, bin_index))
        if length < -neg_length:
            heappush(items, (neg_length + length, item, skip + length))
    return bins


def _tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents and chunk them to ``capacity`` tokens, in one Python process per task.

    Exact duplicates get task-specific ``copy`` numbers as a salt that spreads them across pools.
    The result does not depend on row order, so a retried task produces the same pool assignment.
    """
    schema = to_arrow_schema(DataType.fromDDL(_CHUNK_SCHEMA))
    encode_slices = make_slice_encoder(docs.sparkSession, vocabulary)

    def chunk_document(
        doc_id: int | None, ids: np.ndarray, salt: int
    ) -> Iterator[tuple]:
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes(), salt

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        task_offset = TaskContext.get().partitionId() << _TASK_SHIFT
        for batch in batches:
            for rows, encoded in encode_slices(batch["text"]):
                chunks = []
                for doc_id, tokens in zip(
                    batch["doc_id"][rows].to_pylist(), encoded.to_pylist()
                ):
                    row_hash = xxh64_intdigest(
                        tokens["ids"], xxh64_intdigest(str(doc_id))
                    )
                    salt = task_offset + seen[row_hash] if row_hash in seen else 0
                    seen[row_hash] += 1
                    chunks.extend(chunk_document(doc_id, as_id_array(**tokens), salt))
                yield pa.record_batch(list(zip(*chunks)), schema=schema)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return texts.mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


def _build_sequences(chunks: list[dict], config: PackingConfig) -> Iterator[dict]:
    for i, packed_bin in enumerate(
        assign_to_bins([chunk["length"] for chunk in chunks], config)
    ):
        id_slices, pieces, offset = [], [], 0
        for item, skip, length in packed_bin.placements:
            chunk = chunks[item]
            id_slices.append(
                as_id_array(chunk["ids"], chunk["length"])[skip : skip + length]
            )
            start = chunk["start"] + skip
            pieces.append((chunk["doc_id"], start, length, chunk["doc_tokens"], offset))
            offset += length
        yield {
            "sequence_id": (chunks[0]["pool"] << _POOL_SHIFT) + i,
            "n_tokens": offset,
            "cost": packed_bin.cost,
            "ids": np.concatenate(id_slices).astype(f"<u{ID_BYTES}").tobytes(),
            "pieces": pieces,
        }
