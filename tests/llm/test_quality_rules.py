"""Tests that quality counts are exact and calibrated cutoffs bound the false rejection rate."""

import re
from math import comb
from random import Random

import pytest
from pyspark.sql.functions import avg, col, floor, lit, pmod, when, xxhash64

from recoup.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    binomial_upper_bound,
    calibrate_cutoffs,
    apply_quality_rules,
    with_counts,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text: str) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigram_starts = {}
    for pos in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[pos : pos + 3]), []).append(pos)
    repeated_positions = {
        pos + i
        for starts in trigram_starts.values()
        if len(starts) > 1
        for pos in starts
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:pos] for pos, line in enumerate(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_random_texts(spark):
    rng = Random(6)
    random_texts = [
        "".join(rng.choices("ab é#\n\n \r\u00a0", k=size)) for size in range(150)
    ]
    rows = with_counts(
        documents(spark, [*make_edge_case_rows(), *enumerate(random_texts)])
    ).collect()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS)
        == reference_quality_counts(row.text or "")
        for row in rows
    )
    assert reference_quality_counts("a b c\na b c\n\n\nd #") == (8, 8, 1, 1, 6)


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 40), (19, 20)])
def test_binomial_tail_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)


def test_false_rejection_bound_holds_jointly_across_strata(spark):
    """Symbol ratios are uniform up to 40% for good documents and up to 50% for bad ones."""
    is_good = col("id") % 4 == 0
    counts_df = spark.range(160_000).select(
        col("id").alias("doc_id"),
        is_good.cast("int").alias("quality"),
        floor(col("id") / 4000).alias("lang"),
        lit(1000).alias("n_words"),
        lit(0).alias("n_repeat_words"),
        pmod(xxhash64("id"), when(is_good, 400).otherwise(500)).alias("n_symbols"),
    )
    rules = QualityRules(limits={"symbols": 0.1}, max_false_rejection=0.28)
    cutoffs = calibrate_cutoffs(counts_df, counts_df, rules).collect()
    # A cutoff of 0.283 has a true false rejection rate of 29%, though many samples show under 28%.
    assert len(cutoffs) == 40
    assert {round(row.multiple * 0.1, 3) for row in cutoffs} == {0.336}
    for row in cutoffs:
        bonferroni_bound = binomial_upper_bound(row.good_rejected, 1000, 0.05 / 40)
        assert row.risk_bound == pytest.approx(bonferroni_bound)


def test_calibrates_cutoff_per_stratum_with_enough_labels(spark_at_scale):
    rng, rows, labels = Random(7), [], []

    def add_documents(
        lang: str | None, num_symbols: int, count: int, quality: int | None
    ) -> None:
        for _ in range(count):
            labels.append((len(rows), quality))
            rows.append(
                (
                    len(rows),
                    prose(rng, 100) + "#" * num_symbols,
                    lang,
                    f"{lang} {num_symbols}",
                )
            )

    strata = [("prose", 0, 150), ("code", 60, 150), (None, 0, 150), ("rare", 0, 9)]
    for lang, baseline_symbols, count in strata:
        add_documents(lang, baseline_symbols, count, 1)
        add_documents(lang, baseline_symbols + 50, 20, 0)
        add_documents(lang, 55, 1, None)
    counts_df = with_counts(documents(spark_at_scale, rows))
    cutoffs = calibrate_cutoffs(
        counts_df, spark_at_scale.createDataFrame(labels * 2, LABELS_SCHEMA)
    )
    rejected = apply_quality_rules(counts_df, cutoffs).filter("NOT kept").collect()
    expected = {"prose 50", "prose 55", "code 110", "None 50", "None 55"}
    assert {row.source for row in rejected} == expected
    assert all(row.failed_rules == ["symbols"] for row in rejected)


def test_only_base_rules_apply_to_edge_case_rows_without_usable_labels(spark):
    counts_df = with_counts(
        documents(spark, make_edge_case_rows()).withColumn("KEPT", lit("old"))
    )
    labels = spark.createDataFrame(
        [(None, 1), (9, None), (10, 1), (10, 0), (11, 1)], LABELS_SCHEMA
    )
    cutoffs = calibrate_cutoffs(counts_df, labels)
    assert cutoffs.select("multiple", "n_good", "n_bad").collect() == [(None, 1, 1)]
    rows = apply_quality_rules(counts_df, cutoffs).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        should_fail = row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        assert (row.base_failed, row.kept) == (should_fail, not should_fail)
    assert_conflicting_columns_preserved(rows)


def test_classifies_held_out_documents_correctly(spark, larger_dir):
    counts_df = with_counts(spark.read.parquet(f"{larger_dir}/documents.parquet")).drop(
        "text"
    )
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    classified_df = apply_quality_rules(
        counts_df, calibrate_cutoffs(counts_df, labels.filter("doc_id % 2 = 0"))
    )
    held_out_df = classified_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_empty_input_returns_no_rows(spark):
    counts_df = with_counts(documents(spark, []))
    assert (
        apply_quality_rules(
            counts_df,
            calibrate_cutoffs(counts_df, spark.createDataFrame([], LABELS_SCHEMA)),
        ).collect()
        == []
    )
