"""Readers for input tables at ``<data_dir>/<table>.parquet``, each a file or a directory."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from recoup.sources.schemas import enforce_schema, schema_ddl

BYTES_PER_BATCH = 256 * 1024**3
# By default a file stream ignores files that were written over a week before the newest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and enforce its declared schema."""
    return enforce_schema(spark.read.parquet(table_path(data_dir, table)), table)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and newly added files using its declared schema.

    Existing files are validated first because a stream would read a missing column as nulls.
    """
    try:
        read_table(spark, data_dir, table)
    except AnalysisException as error:
        if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
            raise
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    path_glob = re.sub(r"[^/]+$", r"{\g<0>}", table_path(data_dir, table))
    reader = spark.readStream.schema(schema_ddl(table)).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(path_glob)
