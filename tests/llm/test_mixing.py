"""Tests that raking satisfies all margins jointly and sampling follows the fitted probabilities."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from recoup.llm import mixing
from recoup.llm.mixing import Margin, rake, sample, with_topics
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
)

CELLS_SCHEMA = "source string, lang string, topic string, n_tokens long"
TARGET_MARGINS = (
    Margin("source", {"web": 5, "books": 3, "code": 2}),
    Margin("lang", {"en": 0.6, "de": 0.4}),
    Margin("topic", temperature=0),
)


@pytest.fixture(scope="module")
def cells(spark):
    rng = Random(10)
    levels = product(("web", "books", "code"), ("en", "de"), "abc")
    return spark.createDataFrame(
        [(*cell, rng.randint(1000, 5000)) for cell in levels], CELLS_SCHEMA
    )


def count_retained_tokens(mixture: mixing.Mixture) -> Counter:
    retained_tokens = Counter()
    for levels, n_tokens, probability in mixture.cells.collect():
        retained_tokens.update(dict.fromkeys(levels, n_tokens * probability))
    return retained_tokens


def test_probabilities_match_reference_iterative_proportional_fitting(cells):
    shares = {"web": 0.5, "books": 0.3, "code": 0.2, "en": 0.6, "de": 0.4}
    shares |= dict.fromkeys("abc", 1 / 3)
    token_counts = {tuple(row[:3]): row.n_tokens for row in cells.collect()}
    budget, fitted = 0.2 * sum(token_counts.values()), dict(token_counts)
    for _, (level, share) in product(range(100), shares.items()):
        scale = (
            share * budget / sum(mass for cell, mass in fitted.items() if level in cell)
        )
        fitted = {
            cell: mass * (scale if level in cell else 1)
            for cell, mass in fitted.items()
        }

    mixture = rake(cells, TARGET_MARGINS, keep_share=0.2, tolerance=1e-10)
    actual = {tuple(row.levels): row.probability for row in mixture.cells.collect()}
    assert mixture.converged
    assert actual == pytest.approx(
        {cell: fitted[cell] / token_counts[cell] for cell in token_counts}
    )


def test_distributed_raking_matches_local_raking(cells, monkeypatch):
    local_counts = count_retained_tokens(rake(cells, TARGET_MARGINS, keep_share=0.4))
    monkeypatch.setattr(mixing, "_LOCAL_CELLS", 0)
    assert count_retained_tokens(
        rake(cells, TARGET_MARGINS, keep_share=0.4)
    ) == pytest.approx(local_counts)


def test_undersized_level_is_fully_retained_and_unlisted_level_is_dropped(spark):
    sizes = {"tiny": 10, "middle": 490, "large": 1500, "unlisted": 700}
    rows = [
        (source, lang, "", size)
        for source, size in sizes.items()
        for lang in ("en", "de")
    ]
    margins = [Margin("source", {"tiny": 1, "middle": 1, "large": 1}), Margin("lang")]
    retained_tokens = count_retained_tokens(
        rake(spark.createDataFrame(rows, CELLS_SCHEMA), margins, keep_share=0.25)
    )
    assert retained_tokens == pytest.approx(
        {"tiny": 20, "middle": 490, "large": 490, "en": 500, "de": 500}
    )


def test_conflicting_targets_report_non_convergence(spark):
    cells = spark.createDataFrame(
        [("web", "en", "", 1000), ("books", "de", "", 1000)], CELLS_SCHEMA
    )
    margins = [Margin("source", temperature=0), Margin("lang", {"en": 0.8, "de": 0.2})]
    mixture = rake(cells, margins, keep_share=0.5)
    assert (mixture.converged, mixture.sweeps) == (False, 1000)
    assert mixture.deviation == pytest.approx(0.3)


def test_sample_meets_targets_regardless_of_partitioning(spark_at_scale):
    docs = spark_at_scale.range(30_000).select(
        col("id").alias("doc_id"),
        lit("a copy").alias("text"),
        when(col("id") % 4 > 0, "hot").alias("source"),
        (col("id") % 7 + 1).alias("n_tokens"),
    )
    mixture = rake(docs, [Margin("source", {"hot": 1, "": 1})], keep_share=0.3)
    baseline, repartitioned = (
        dict(
            sample(df, mixture)
            .filter("kept")
            .groupBy("source")
            .sum("n_tokens")
            .collect()
        )
        for df in (docs, docs.repartition(5))
    )
    assert (
        baseline
        == repartitioned
        == pytest.approx({"hot": 18_000, None: 18_000}, rel=0.04)
    )


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = ["Glacier ice, the glacier retreats", "one GLACIER", "no long word", None]
    rows = with_topics(documents(spark, [*enumerate(texts)]), topics=1000).collect()
    assert [row.n_tokens for row in rows] == [5, 2, 3, 0]
    assert (
        rows[0].topic == rows[1].topic is not None
        and rows[2].topic is rows[3].topic is None
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None), (2, "")], []])
def test_every_row_gets_a_probability(spark, rows):
    docs_with_topics = with_topics(documents(spark, rows))
    result = sample(docs_with_topics, rake(docs_with_topics)).collect()
    assert len(result) == len(rows) and all(0 <= row.probability <= 1 for row in result)
    expected_tokens = sum(row.n_tokens * row.probability for row in result)
    assert expected_tokens == pytest.approx(0.7 * sum(row.n_tokens for row in result))
    assert_conflicting_columns_preserved(result)
