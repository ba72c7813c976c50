"""Read every file in a folder tree as a row of (file_path, saved_at, size, content).

Spark's file source skips empty files and names that start with a dot or an underscore. Users do
give workbooks such names, so those files are found by a second listing and read directly on the
executors. Content is null for any that cannot be opened.
"""

import re
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, substr, timestamp_millis

from recoup.filesystem import FileSystem
from recoup.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_SCHEMA = "file_path string, saved_at timestamp_ntz, size bigint, content binary"
# Paths that Spark may treat as metadata files or in-progress copies.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)[._]|\._COPYING_")


def read_folder(spark: SparkSession, root: str, name_contains: str = "") -> DataFrame:
    """Read the files under ``root`` with relative paths, optionally filtered by name substring."""
    reader = spark.read.format("binaryFile").options(**_listing_options(name_contains))
    files_df = _with_relative_paths(root, reader.load(root))
    skipped_df = _list_skipped_files(spark, root, name_contains)
    return (
        files_df
        if skipped_df is None
        else files_df.union(_load_contents(root, skipped_df))
    )


def stream_folder(spark: SparkSession, root: str, inbox: str) -> DataFrame:
    """Stream the same files as ``read_folder``, plus those that arrive later.

    Files that Spark skips are streamed from a staging table at ``inbox``. Each call appends the
    newly discovered ones to that table.
    """
    skipped_df = _list_skipped_files(spark, root)
    if not FileSystem(spark, inbox).exists(""):
        spark.createDataFrame([], _FILES_SCHEMA).write.parquet(inbox)
    if skipped_df is not None:
        new_df = skipped_df.join(
            spark.read.schema(_FILES_SCHEMA).parquet(inbox), "file_path", "left_anti"
        )
        if not new_df.isEmpty():
            _load_contents(root, new_df).write.parquet(inbox, mode="append")

    reader = spark.readStream.format("binaryFile").options(
        **_listing_options() | NO_FILE_AGE_LIMIT_OPTIONS
    )
    files_df = _with_relative_paths(root, reader.schema(_BINARY_FILE_SCHEMA).load(root))
    return files_df.union(
        spark.readStream.schema(_FILES_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(inbox)
    )


def _listing_options(name_contains: str = "") -> dict[str, str]:
    escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name_contains)
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*{escaped}*" if escaped else "*",
    }


def _with_relative_paths(root: str, files_df: DataFrame) -> DataFrame:
    """Select the file columns with paths relative to ``root``, excluding hidden paths.

    Modification time and size come from file metadata, so filters on them prune files unopened.
    """
    prefix = FileSystem(files_df.sparkSession, root).qualified_root().rstrip("/") + "/"
    return files_df.select(
        substr("path", lit(len(prefix) + 1)).alias("file_path"),
        col("_metadata.file_modification_time").cast("timestamp_ntz").alias("saved_at"),
        col("_metadata.file_size").alias("size"),
        "content",
    ).filter(~col("file_path").rlike(_HIDDEN_PATH_PATTERN.pattern))


def _list_skipped_files(
    spark: SparkSession, root: str, name_contains: str = ""
) -> DataFrame | None:
    """Return (file_path, saved_at, size) for files that Spark skips, or None if there are none."""

    def is_skipped(path: str, size: int) -> bool:
        return name_contains in path.rpartition("/")[2] and (
            not size or bool(_HIDDEN_PATH_PATTERN.search(path))
        )

    skipped_files = [*FileSystem(spark, root).files_where(is_skipped)]
    if not skipped_files:
        return None
    listing_df = spark.createDataFrame(
        skipped_files, "file_path string, size bigint, millis bigint"
    )
    saved_at = timestamp_millis("millis").cast("timestamp_ntz").alias("saved_at")
    return listing_df.select("file_path", saved_at, "size")


def _load_contents(root: str, listing_df: DataFrame) -> DataFrame:
    root_uri = quote(
        FileSystem(listing_df.sparkSession, root).qualified_root(), safe="/:@"
    )

    def read_file(path: str) -> bytes | None:
        try:
            fs, folder = pyarrow.fs.FileSystem.from_uri(root_uri)
            with fs.open_input_file(f"{folder}/{path}") as file:
                return file.read()
        except (OSError, pa.ArrowException):
            return None

    def read_batch(paths: pa.Array, sizes: pa.Array) -> pa.Array:
        files = zip(paths.to_pylist(), sizes.to_pylist())
        return pa.array(
            [read_file(path) if size else b"" for path, size in files], pa.binary()
        )

    return listing_df.withColumn(
        "content", arrow_udf(read_batch, "binary")("file_path", "size")
    )
