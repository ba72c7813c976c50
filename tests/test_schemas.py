from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recoup.sources.schemas import INPUT_COLUMNS, SchemaError, enforce_schema
from recoup.sources.tables import stream_table


def test_enforce_schema_casts_compatible_types_and_drops_extra_columns(spark):
    df = spark.sql(
        "SELECT 'x' AS extra, 'a' AS title, 'gh_a' AS originid, 7 AS notice_id,"
        " TIMESTAMP '2019-03-10 08:30:00' AS update_time"
    )
    notices = enforce_schema(df, "notifications")
    assert notices.dtypes == list(INPUT_COLUMNS["notifications"].items())
    assert notices.first() == (7, "gh_a", "a", datetime(2019, 3, 10, 8, 30))


def test_schema_error_lists_all_mismatches(spark):
    df = spark.sql(
        "SELECT 1.5D AS notice_id, 'gh_a' AS originid, 'noon' AS update_time"
    )
    with pytest.raises(SchemaError) as exc_info:
        enforce_schema(df, "notifications")
    assert str(exc_info.value) == (
        "notifications: notice_id is double, not bigint; title is missing;"
        " update_time is string, not timestamp_ntz"
    )


def test_stream_accepts_empty_directory_but_rejects_invalid_schema(spark, tmp_path):
    table_dir = tmp_path / "line_spend.parquet"
    table_dir.mkdir()
    assert stream_table(spark, tmp_path, "line_spend").isStreaming
    pq.write_table(pa.table({"line": ["ads"]}), table_dir / "part.parquet")
    with pytest.raises(SchemaError, match="spend is missing"):
        stream_table(spark, tmp_path, "line_spend")
