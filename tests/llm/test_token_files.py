"""Test that Huffman codes are optimal and canonical, and that token files round-trip losslessly."""

from itertools import combinations_with_replacement
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from recoup.llm.huffman import HuffmanCode, compute_code_lengths
from recoup.llm.queries import word_vocabulary
from recoup.llm.token_files import read_tokens, write_tokens
from recoup.llm.tokens import Vocabulary, as_id_array, with_tokens
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
)


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=8), st.integers(3, 6))
def test_code_lengths_are_optimal_under_length_limit(counts, max_length):
    lengths = compute_code_lengths(np.array(counts), max_length)
    candidates = combinations_with_replacement(range(1, max_length + 1), len(counts))
    valid = (bits for bits in candidates if sum(2.0**-b for b in bits) <= 1)
    assert lengths @ counts == min(
        np.dot(bits, sorted(counts, reverse=True)) for bits in valid
    )
    assert lengths.max() <= max_length and (2.0**-lengths).sum() == 1


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5), 2)


def test_codes_are_canonical():
    # The codes are 9: 0, 2: 10, 4: 110 and 7: 111.
    code = HuffmanCode(np.array([2, 4, 7, 9]), np.array([2, 3, 3, 1]))
    payload, bit_offsets = code.encode(np.array([9, 2, 4, 7, 2]), np.array([4, 1]))
    assert payload == bytes([0b01011011, 0b10000000, 0b10000000])
    assert bit_offsets.tolist() == [0, 1, 3, 6, 16]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 29), min_size=1, max_size=300),
    st.integers(5, 20),
    st.data(),
)
def test_blocks_decode_independently(ids, max_length, data):
    code = HuffmanCode(
        np.arange(30), compute_code_lengths(2 ** np.arange(30), max_length)
    )
    payload, bit_offsets = code.encode(np.array(ids), np.array([len(ids)]))
    start = data.draw(st.integers(0, len(ids) - 1))
    assert code.decode(
        payload, bit_offsets[[start]], np.array([len(ids) - start])
    ).tolist() == (ids[start:])


def test_per_word_tokenization_matches_full_text_tokenization(spark, encode):
    rows = with_tokens(
        documents(spark, make_edge_case_rows()), word_vocabulary(2)
    ).collect()
    assert all(
        as_id_array(r.ids, r.n_tokens).tolist() == [*encode(r.text), 2] for r in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_supports_bpe_tokenizer_and_32_bit_ids(spark, tokenizer_dir, output_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    text = "Spaces  matter\nhere"
    write_tokens(
        documents(spark, [(1, text)]), Vocabulary(path, end_id=70_000), output_dir
    )
    [row] = read_tokens(spark, output_dir).collect()
    assert ids_of(row) == [*Tokenizer.from_file(path).encode(text).ids, 70_000]


def ids_of(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def test_edge_case_rows_round_trip_in_order(spark_at_scale, encode, output_dir):
    rows = make_edge_case_rows()
    write_tokens(
        documents(spark_at_scale, rows),
        word_vocabulary(2),
        output_dir,
        shard_tokens=9000,
    )
    actual = sorted(
        read_tokens(spark_at_scale, output_dir).collect(), key=lambda row: row.start
    )

    expected = [(doc_id, [*encode(text), 2]) for doc_id, text in rows]
    assert sorted(str((row.doc_id, ids_of(row))) for row in actual) == sorted(
        map(str, expected)
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(d for d, _ in rows if d),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]

    shard_paths = sorted(Path(output_dir, "shards").glob("*.parquet"))
    stored_offsets = [
        start
        for path in shard_paths
        for start in pq.read_table(path)["start"].to_pylist()
    ]
    assert len(shard_paths) > 1 and stored_offsets == [row.start for row in actual]


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_distributed_across_shards(
    spark, encode, output_dir, doc_id
):
    write_tokens(
        documents(spark, [(doc_id, "the same")] * 400), word_vocabulary(2), output_dir
    )
    shards = [
        pq.read_table(path)
        for path in sorted(Path(output_dir, "shards").glob("*.parquet"))
    ]
    n_tokens = len(encode("the same")) + 1
    assert max(map(len, shards)) < 60
    assert [s for shard in shards for s in shard["start"].to_pylist()] == [
        *range(0, 400 * n_tokens, n_tokens)
    ]


def test_reads_arbitrary_token_ranges(spark, encode, output_dir):
    rng = Random(3)
    texts = [prose(rng, n_words) for n_words in (700, 3, 400)]
    write_tokens(documents(spark, [*enumerate(texts)]), word_vocabulary(2), output_dir)
    stream = [token for text in texts for token in (*encode(text), 2)]
    for start, stop in (
        (0, 1),
        (256, 512),
        (300, len(stream) - 5),
        (9, 9),
        (700, 10**9),
    ):
        rows = sorted(read_tokens(spark, output_dir, start, stop).collect())
        assert [token for row in rows for token in ids_of(row)] == stream[start:stop]

    payloads = pq.read_table(Path(output_dir, "shards"))["payload"].to_pylist()
    token_probs = np.unique(stream, return_counts=True)[1] / len(stream)
    assert (
        8 * sum(map(len, payloads)) / len(stream)
        < -(token_probs @ np.log2(token_probs)) + 0.1
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "")]])
def test_corpus_with_at_most_one_token_round_trips(spark, output_dir, rows):
    write_tokens(documents(spark, rows), word_vocabulary(2), output_dir)
    assert [ids_of(row) for row in read_tokens(spark, output_dir).collect()] == [
        [2]
    ] * len(rows)


def test_write_fails_if_corpus_already_exists(spark, output_dir):
    write_tokens(documents(spark, [(1, "a")]), word_vocabulary(2), output_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, [(1, "b")]), word_vocabulary(2), output_dir)
