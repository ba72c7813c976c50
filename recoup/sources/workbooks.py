"""Scan ``.xlsx`` workbooks into sheet rows with a fixed schema.

The input is a DataFrame of (file_path, saved_at, size, content), read from a directory tree or a
table. Workbooks are not splittable, so each is decoded by one task and parallelism is across files.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, length, lit, posexplode, size, struct
from pyspark.sql.pandas.types import from_arrow_type

from recoup.functions.text import extract_file_name
from recoup.sinks.store import Store
from recoup.sources import xlsx
from recoup.sources.folders import read_folder
from recoup.sources.tables import read_table
from recoup.vocabulary import LOCK_FILE_PREFIX

cloudpickle.register_pickle_by_value(xlsx)

SCANNED_TABLE = "scanned"
UNREADABLE_TABLE = "unreadable_workbooks"

_SPLITS_PER_CORE = 4
_SCANNED_SCHEMA = from_arrow_type(xlsx.ROW_TYPE, prefer_timestamp_ntz=True)


@dataclass(frozen=True)
class SheetSelector:
    """Selects sheets by position (``first``), exact name (``names``) or substring (``tokens``)."""

    first: bool = False
    names: tuple[str, ...] = ()
    tokens: tuple[str, ...] = ()

    def selected(self) -> Column:
        """Return a predicate that matches rows from the selected sheets."""
        sheet_name = col("sheet_name")
        conditions = [col("sheet_index") == 0] if self.first else []
        conditions += [sheet_name == name for name in self.names]
        conditions += [sheet_name.contains(token) for token in self.tokens]
        return reduce(or_, conditions, lit(False))

    def literal(self) -> Column:
        """Return the selector as a struct literal that the decoder uses to filter sheets."""
        return struct(
            lit(self.first).alias("first"),
            lit(list(self.names)).cast("array<string>").alias("names"),
            lit(list(self.tokens)).cast("array<string>").alias("tokens"),
        )


ALL_SHEETS = SheetSelector(tokens=("",))
FIRST_SHEET = SheetSelector(first=True)


def workbook_files(
    spark: SparkSession, data_dir: str, workbook_dir: str | None
) -> DataFrame:
    """Read workbook files from ``workbook_dir`` if given, otherwise from the input table."""
    if workbook_dir is None:
        files = read_table(spark, data_dir, "workbook_files")
        return files.withColumn("size", length("content").cast("long"))
    return read_folder(spark, workbook_dir)


def is_lock_file() -> Column:
    """Return whether ``file_path`` is a lock file created for an open workbook."""
    return extract_file_name("file_path").startswith(LOCK_FILE_PREFIX)


def scan_workbooks(
    files: DataFrame, sheets: SheetSelector | Column = ALL_SHEETS
) -> DataFrame:
    """Decode the selected sheets of every file in a batch or streaming DataFrame.

    ``sheets`` is one selector for all files, or a per-file array of ``SheetSelector.literal()``
    values. The result has one row per sheet row, plus one per file with its ``sheets`` or
    ``error``. Split it with ``sheet_rows`` and ``file_outcomes``, materializing it first if both
    are needed.
    """
    selectors = array(sheets.literal()) if isinstance(sheets, SheetSelector) else sheets
    to_decode = files.select(
        "file_path", "saved_at", "content", selectors.alias("wanted")
    ).where(~is_lock_file() & (size("wanted") > 0))
    # Decoding costs far more than shuffling the compressed bytes. Input partitions can be skewed or
    # empty, so repartition unless there are already several per core.
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = 0 if files.isStreaming else files.rdd.getNumPartitions()
    if num_partitions < num_cores * _SPLITS_PER_CORE:
        to_decode = to_decode.repartition(max(num_cores, num_partitions), "file_path")
    return to_decode.mapInArrow(xlsx.decode_batches, _SCANNED_SCHEMA)


def store_scan(
    store: Store, files: DataFrame, sheets: SheetSelector = ALL_SHEETS
) -> DataFrame:
    """Publish a scan and its list of unreadable files, then return the stored sheet rows."""
    with store.release() as release:
        release.replace(SCANNED_TABLE, scan_workbooks(files, sheets))
        release.replace(UNREADABLE_TABLE, unreadable_files(release.read(SCANNED_TABLE)))
    return sheet_rows(release.read(SCANNED_TABLE))


def sheet_rows(scanned: DataFrame) -> DataFrame:
    """Return the decoded sheet rows of a scan, excluding the per-file summary rows."""
    return scanned.where(col("row_no").isNotNull()).drop("sheets", "error")


def file_outcomes(scanned: DataFrame) -> DataFrame:
    """Return (file_path, sheets, error) per file, listing all its sheets or its read error."""
    return scanned.where(col("row_no").isNull()).select("file_path", "sheets", "error")


def unreadable_files(scanned: DataFrame) -> DataFrame:
    """Return the path and failure reason of each unreadable file in a scan."""
    return scanned.where(col("error").isNotNull()).select(
        "file_path", col("error").alias("reason")
    )


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-blank cell, with its location and header."""
    row_key = ["file_path", "sheet_index", "sheet_name", "row_no"]
    cells = df.select(*row_key, "headers", posexplode("cells").alias("col_no", "cell"))
    return cells.where(col("cell").isNotNull()).select(
        *row_key,
        "col_no",
        get("headers", "col_no").alias("header"),
        "cell.kind",
        "cell.value"
    )
