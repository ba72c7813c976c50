"""Tests that importance resampling is proportional to weight and drops low-quality documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from recoup.llm.resampling import (
    fit_log_ratios,
    sample_positive_examples,
    hash_ngrams,
    resample,
    resample_by_labels,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
)

LABELS_SCHEMA = "doc_id long, quality int"
NUM_BUCKETS = 1 << 16


def bucket_of(word: str) -> int:
    return hash_ngrams([word], NUM_BUCKETS)[0][0]


def test_ngrams_respect_document_boundaries_and_repeats_share_a_token():
    buckets, doc_indices = hash_ngrams(["a b!!", "", "b"], NUM_BUCKETS)
    assert doc_indices.tolist() == [0, 0, 0, 2, 0, 0]
    assert buckets[:4].tolist() == [*map(bucket_of, ("a", "b", "!!", "b"))]
    assert (
        hash_ngrams(["x x x"], NUM_BUCKETS)[0][2]
        == hash_ngrams(["y y y"], NUM_BUCKETS)[0][2]
    )


def test_ratios_compare_target_counts_with_expected_counts_under_raw_model(spark):
    raw_df = documents(spark, [*enumerate(["good"] * 30 + ["junk"] * 10)])
    ratios = np.exp(
        fit_log_ratios(raw_df, raw_df.filter("doc_id < 8"), prior_count=1, slack=0.1)
    )
    assert ratios[bucket_of("good")] == pytest.approx((8 + 1) / (6 + 1))
    assert ratios[bucket_of("junk")] == pytest.approx((0 + 1) / (2 + 1) * np.exp(0.1))
    assert ratios[bucket_of("unseen")] == 1


@pytest.mark.parametrize("size", [0, 1, 137, 300, 999])
def test_retains_exactly_top_k_rows_by_sample_key(spark_at_scale, size):
    rng = Random(8)
    docs = documents(spark_at_scale, [(doc_id, prose(rng, 9)) for doc_id in range(300)])
    rows = resample(docs, np.random.default_rng(0).normal(size=64), size).collect()
    kept_by_rank = [row.kept for row in sorted(rows, key=lambda row: -row.sample_key)]
    assert kept_by_rank == [rank < size for rank in range(300)]


def test_small_sample_is_proportional_to_weights(spark):
    log_ratios = np.zeros(NUM_BUCKETS)
    log_ratios[bucket_of("heavy")] = np.log(3)
    text = when(col("id") % 2 == 0, "heavy").otherwise("light")
    docs = spark.range(60_000).select(col("id").alias("doc_id"), text.alias("text"))
    counts = dict(
        resample(docs, log_ratios, 1000)
        .filter("kept")
        .groupBy("text")
        .count()
        .collect()
    )
    assert counts["heavy"] + counts["light"] == 1000 and 705 < counts["heavy"] < 790


def test_separates_held_out_documents_by_quality(spark, given_dir):
    docs = spark.read.parquet(f"{given_dir}/documents.parquet")
    labels = spark.read.parquet(f"{given_dir}/labels.parquet")
    sampled_df = resample_by_labels(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = sampled_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.05


def test_positive_examples_are_capped_and_have_only_positive_labels(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)])
    rows = [(1, 1), (1, 1), (2, 1), (2, 0), (3, None), (4, 1), (None, 1)]
    labels = spark.createDataFrame(rows, LABELS_SCHEMA)
    assert sorted(
        row.doc_id for row in sample_positive_examples(docs, labels).collect()
    ) == [1, 4]
    assert sample_positive_examples(docs, labels, max_examples=1).count() == 1


def test_retains_all_edge_case_rows_when_labels_are_empty(spark):
    sampled_df = resample_by_labels(
        documents(spark, make_edge_case_rows()),
        spark.createDataFrame([], LABELS_SCHEMA),
    )
    rows = sampled_df.collect()
    assert [(row.log_weight, row.kept) for row in rows] == [(0.0, True)] * len(
        make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(rows)


def test_resampling_is_independent_of_partitioning(spark):
    docs = documents(spark, make_edge_case_rows())
    labels = spark.createDataFrame([(7, 1), (8, 0)], LABELS_SCHEMA)
    baseline, repartitioned = (
        sorted(resample_by_labels(df, labels).select("sample_key", "kept").collect())
        for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned


def test_empty_input_returns_empty_sample(spark):
    assert resample_by_labels(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    ).isEmpty()
