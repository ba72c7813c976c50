"""Tests that sequence packing preserves all tokens, keeps utilization high and balances cost."""

import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.llm.packing import (
    PackingConfig,
    assign_to_bins,
    pack_documents,
    explode_pieces,
)
from recoup.llm.queries import word_vocabulary
from recoup.llm.tokens import Encoder, Vocabulary, as_id_array
from tests.llm.support import (
    documents,
    fail_first_task_attempt,
    make_edge_case_rows,
    prose,
)


def load_word_tokenizer() -> tuple[str, Vocabulary]:
    vocabulary = word_vocabulary(1)
    return Path(vocabulary.path).read_text("utf-8"), vocabulary


def reference_assign_bins(
    lengths: list[int], config: PackingConfig
) -> list[list[tuple]]:
    bins = [[] for _ in range(-(-sum(lengths) // config.capacity))]
    items = [(-length, item, 0) for item, length in enumerate(lengths)]
    while items:
        items.sort()
        neg_length, item, offset = items.pop(0)
        free_space = [
            config.capacity - sum(piece[2] for piece in pieces) for pieces in bins
        ]
        costs = [sum(config.cost(piece[2]) for piece in pieces) for pieces in bins]
        candidates = [i for i, free in enumerate(free_space) if free >= -neg_length]
        bin_index = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else free_space.index(max(free_space))
        )
        length = min(-neg_length, free_space[bin_index])
        bins[bin_index].append((item, offset, length))
        if length < -neg_length:
            items.append((neg_length + length, item, offset + length))
    return bins


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_assigns_each_item_to_lowest_cost_bin_with_capacity(lengths):
    config = PackingConfig(capacity=16, quadratic_cost=0.25)
    assert [
        b.placements for b in assign_to_bins(lengths, config)
    ] == reference_assign_bins(lengths, config)


def test_quadratic_attention_cost_changes_bin_assignment():
    def get_lengths_per_bin(quadratic_cost: float) -> list[list[int]]:
        bins = assign_to_bins(
            [7, 4, 4, 2], PackingConfig(capacity=12, quadratic_cost=quadratic_cost)
        )
        return [
            [piece.length for piece in packed_bin.placements] for packed_bin in bins
        ]

    assert get_lengths_per_bin(0.0) == [[7, 2], [4, 4]]
    assert get_lengths_per_bin(1.0) == [[7], [4, 4, 2]]


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, encode):
    rows = make_edge_case_rows()
    packed_df = pack_documents(
        documents(spark, rows), word_vocabulary(1), PackingConfig(512, pool_size=200)
    )
    sequences, actual = packed_df.collect(), Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            indexed_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *entry) for entry in indexed_tokens
            )
            offset += piece.length
        assert offset == len(ids) == sequence.n_tokens <= 512

    encoded = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert actual.total() / (512 * len(sequences)) > 0.98


def test_pieces_have_valid_checksums_and_are_independent_of_partitioning(spark, encode):
    rng = Random(2)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(150)]
    docs = documents(spark, [*enumerate(texts)])
    config = PackingConfig(128, pool_size=100)
    pieces, repartitioned_pieces = (
        sorted(explode_pieces(pack_documents(df, word_vocabulary(1), config)).collect())
        for df in (docs, docs.repartition(5))
    )
    assert pieces == repartitioned_pieces
    for piece in pieces:
        ids = [*encode(texts[piece.doc_id]), 1][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_task_retries_produce_identical_sequences(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=False)
    baseline_df, retried_df = (
        pack_documents(df, word_vocabulary(1))
        for df in (docs, fail_first_task_attempt(docs))
    )
    assert (
        baseline_df.sort("sequence_id").collect()
        == retried_df.sort("sequence_id").collect()
    )


def test_packing_duplicate_doc_ids_is_independent_of_row_order(spark):
    rows = [(7, prose(Random(i % 40), 9)) for i in range(60)]
    dfs = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        pack_documents(df, word_vocabulary(1), PackingConfig(pool_size=10))
        for df in dfs
    )
    assert sorted(forward_df.collect()) == sorted(reversed_df.collect())


def test_heavily_duplicated_row_does_not_skew_pools(spark):
    docs = documents(spark, [(7, "the same row")] * 2000)
    pool_sizes = defaultdict(int)
    for sequence in pack_documents(
        docs, word_vocabulary(1), PackingConfig(pool_size=200)
    ).collect():
        pool_sizes[sequence.sequence_id >> 32] += len(sequence.pieces)
    assert len(pool_sizes) == 10 and max(pool_sizes.values()) < 400


def test_empty_input_returns_no_sequences(spark):
    assert (
        explode_pieces(
            pack_documents(documents(spark, []), word_vocabulary(1))
        ).collect()
        == []
    )


def test_capacity_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        PackingConfig(capacity=0)


def test_encoder_cache_memory_per_word_is_bounded():
    rng = Random(5)
    encoder = Encoder(*load_word_tokenizer())
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(20_000)]
    texts = pa.array([" ".join(words)])
    encoder.encode(pa.array(["first"]))
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 90 * len(words)


@pytest.mark.parametrize("remembered_bytes", [0, 5_000, 1 << 20])
def test_cache_eviction_does_not_change_token_ids(
    monkeypatch, encode, remembered_bytes
):
    monkeypatch.setattr("recoup.llm.tokens._REMEMBERED_BYTES", remembered_bytes)
    encoder = Encoder(*load_word_tokenizer())
    for text in 2 * [
        "One, one. ONE!? , (one) Één;",
        *(text or "" for _, text in make_edge_case_rows()),
    ]:
        (encoded,) = encoder.encode(pa.array([text])).to_pylist()
        assert as_id_array(**encoded).tolist() == [*encode(text), 1]
