"""Tests for each corpus pipeline stage, including edge cases. Email addresses are synthetic."""

from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from recoup.llm import simhash
from recoup.workspace import stage
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support.plans import get_staging_broadcast_columns

LABELS_SCHEMA = "doc_id long, quality int"


def collect_stage_outputs(spark, docs, labels: list[tuple], data_dir) -> list[list]:
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    input_dtypes, outputs = docs.dtypes, []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(data_dir)), name)
        outputs.append(docs.collect())
    return outputs


def test_each_stage_transforms_previous_stage_output(spark, encode, tmp_path):
    rng = Random(12)
    texts = [f"{prose(rng, 150)} to user{i}@example.org" for i in range(120)]
    texts += texts[:10] + [prose(rng, 150).replace(" ", "### ") for _ in range(20)]
    rows = [
        (i, text, "en", "web" if i % 4 else "books") for i, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 130)) for doc_id in range(0, 150, 2)]
    docs = documents(spark, rows)
    filtered, deduplicated, redacted, sampled, pieces = collect_stage_outputs(
        spark, docs, labels, tmp_path
    )

    assert sorted(row.doc_id for row in filtered) == [*range(130)]
    assert all(
        sorted(row.doc_id for row in rows) == [*range(120)]
        for rows in (deduplicated, redacted)
    )
    assert all(
        row.text.endswith(" to [EMAIL]") and row.n_chars == len(row.text)
        for row in redacted
    )
    assert set(sampled) < set(redacted) and len(sampled) > 60
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in sampled}
    assert sum(piece.length for piece in pieces) == sum(
        len(encode(row.text)) + 1 for row in sampled
    )

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(pieces)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_all_stages_handle_edge_case_and_empty_inputs(spark_at_scale, tmp_path, rows):
    docs = documents(spark_at_scale, rows)
    filtered, deduplicated, redacted, sampled, pieces = collect_stage_outputs(
        spark_at_scale, docs, [], tmp_path
    )
    # Four rows have no words and three have identical text; deduplication keeps one per group.
    assert (len(filtered), len(deduplicated), len(redacted)) == (
        (17, 12, 12) if rows else (0, 0, 0)
    )
    assert sum(piece.start == 0 for piece in pieces) == len(sampled)
    assert_conflicting_columns_preserved(sampled)


def test_deduplication_does_not_broadcast_fingerprint_variants(spark, tmp_path):
    docs = documents(spark, [(i, prose(Random(i), 20)) for i in range(30)])
    broadcast_columns = get_staging_broadcast_columns(
        simhash,
        lambda: corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path)),
    )
    assert "cell" in broadcast_columns and "variant" not in broadcast_columns


def get_python_batch_sizes(spark) -> list[int]:
    """Return the row count of each Arrow batch for a single task with 120 texts of 100 kB each."""

    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    texts = spark.range(120, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    return [row.n for row in texts.mapInArrow(count_rows, "n long").collect()]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_limits_arrow_batch_size(spark, tmp_path, name):
    session = spark.newSession()
    session.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    dict(corpus_pipeline.STAGES)[name](
        session, documents(session, [(1, "one")]), str(tmp_path)
    )
    batch_sizes = get_python_batch_sizes(session)
    assert sum(batch_sizes) == 120 and max(batch_sizes) < 25


def test_preserves_user_configured_arrow_batch_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    corpus_pipeline.pack_sequences(
        session, documents(session, [(1, "one")]), str(tmp_path)
    )
    assert get_python_batch_sizes(session) == [120]
