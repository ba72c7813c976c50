"""Staging area on storage shared by all executors.

Intermediate results are materialized there so that they survive executor loss.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from recoup.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_paths_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    """Return a temp directory, deleted at exit, for local sessions with no checkpoint directory."""
    temp_dir = tempfile.mkdtemp(prefix="recoup-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared staging directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_dir(spark)}/recoup/{app_id}/{prefix}-{uuid.uuid4().hex}"


def stage(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialize ``df`` as a new Parquet table and return a DataFrame that reads it.

    Besides truncating the lineage, this gives the optimizer accurate size statistics and enables
    column pruning in downstream reads.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, prefix)
    df.write.parquet(
        path, "errorifexists", partitionBy=partition_by, compression=compression
    )
    if (staged_paths := _staged_paths_in_scope.get()) is not None:
        staged_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that were staged within this context.

    Tables staged outside a scope are retained, because a DataFrame that reads them may be
    evaluated at any time.
    """
    staged_paths: list[str] = []
    token = _staged_paths_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_paths_in_scope.reset(token)
        for path in staged_paths:
            FileSystem(spark, path).remove_root()
