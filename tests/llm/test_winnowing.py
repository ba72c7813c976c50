"""Test native Spark winnowing against the sequential algorithm and its detection guarantee."""

from random import Random

import pytest
import regex
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from recoup.llm.queries import document_fingerprints
from recoup.llm.winnowing import (
    WinnowingConfig,
    format_fingerprint,
    fingerprint,
    jaccard_similarity,
    window_minima,
    with_fingerprints,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support.plans import get_physical_plan

UINT64_MASK = 2**64 - 1


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (64 - bits)) & UINT64_MASK


def reference_rolling_hashes(text: str, ngram_size: int) -> list[int]:
    """Compute rolling n-gram hashes, adding one word and removing one at each step."""
    words = regex.findall(r"[\p{Han}\p{Hiragana}]|[\p{L}\p{N}]+", text.lower())
    word_hashes = [xxh64_intdigest(word, 42) for word in words]
    hashes = []
    current = 0
    for i, word_hash in enumerate(word_hashes):
        outgoing_hash = (
            rotate_left(word_hashes[i - ngram_size], ngram_size)
            if i >= ngram_size
            else 0
        )
        current = rotate_left(current, 1) ^ word_hash ^ outgoing_hash
        hashes.append(current - 2**64 if current >> 63 else current)
    return hashes[min(ngram_size, len(hashes)) - 1 :]


def reference_winnow(hashes: list[int], window: int) -> list[tuple]:
    starts = range(max(len(hashes) - window + 1, 1) if hashes else 0)
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    min_positions = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(min_positions)]


def test_window_minima_matches_paper_example(spark):
    hashes = [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    [minima] = spark.range(1).select(window_minima(lit(hashes), 4)).first()
    assert minima == [(3, 17), (6, 17), (8, 8), (11, 39), (15, 17)]


@pytest.mark.parametrize("window", [1, 2, 3, 7, 8])
def test_selects_rightmost_hash_on_ties(spark, window):
    rng = Random(window)
    rows = [(rng.choices(range(4), k=size % 30),) for size in range(200)]
    df = spark.createDataFrame(rows, "hashes array<long>")
    for hashes, minima in df.select(
        "hashes", window_minima(col("hashes"), window)
    ).collect():
        assert minima == reference_winnow(hashes, window)


@pytest.mark.parametrize("winnowing", [WinnowingConfig(), WinnowingConfig(1, 3)])
def test_edge_case_fingerprints_match_rolling_hash_reference(spark, winnowing):
    rows = with_fingerprints(
        documents(spark, make_edge_case_rows()), winnowing
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        hashes = reference_rolling_hashes(row.text or "", winnowing.gram_words)
        assert row.fingerprint == reference_winnow(hashes, winnowing.window)
    assert_conflicting_columns_preserved(rows)


def test_detects_and_locates_shared_passage_of_guaranteed_length(spark):
    rng, pairs = Random(5), []
    for _ in range(200):
        passage, shift = prose(rng, WinnowingConfig().guaranteed_words), rng.randint(
            0, 30
        )
        left = f"{prose(rng, 20)} {passage} {prose(rng, 20)}"
        right = f"{prose(rng, 20 + shift)}: {passage.upper()}! {prose(rng, 9)}"
        pairs.append((left, right, shift))
    df = spark.createDataFrame(pairs, "one string, other string, shift int")
    fingerprints_df = df.select(fingerprint("one"), fingerprint("other"), "shift")
    for left, right, shift in fingerprints_df.collect():
        assert {(pos + shift, hash_value) for pos, hash_value in left} & set(right)


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    fingerprint_type = "array<struct<position: int, hash: long>>"
    rows = [
        ([(0, 1), (3, 255), (9, 1)], [(5, 255), (6, 3), (7, 4)]),
        ([], []),
        ([], [(0, 1)]),
    ]
    df = spark.createDataFrame(rows, f"a {fingerprint_type}, b {fingerprint_type}")
    actual = df.select(jaccard_similarity("a", "b"), format_fingerprint("a")).collect()
    assert actual == [(0.25, "0:1,3:FF,9:1"), (1.0, ""), (0.0, "")]


def test_plan_has_no_python_udf_or_shuffle(spark, given_dir):
    plan = get_physical_plan(document_fingerprints(spark, given_dir))
    assert not regex.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
