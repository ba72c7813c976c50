"""Streaming ingestion of deal workbooks into an append-only ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from recoup.ledgers.deals import parse_deal_rows
from recoup.sources.feeds import DEALS
from recoup.sources.intake import select_deal_columns
from recoup.sources.workbooks import scan_workbooks, unreadable_files

_LEDGER_COLUMNS = {
    "file_path": "string",
    "row_no": "bigint",
    "account_name": "string",
    "account_id": "string",
    "date": "date",
    "amount": "decimal(28,8)",
}
_SINK_COLUMNS = {**_LEDGER_COLUMNS, "error": "string", "outcome": "string"}


def ingest_deal_workbooks(files: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append each workbook's deal lines, or its read error, exactly once.

    Both are written to a single file sink as separate partitions, so each workbook is decoded once
    and Spark's commit log covers both the ledger and the quarantine.
    """
    raw_df = scan_workbooks(files.filter(DEALS.owns_file()), DEALS.sheets)
    has_error = col("error").isNotNull()
    parsed_df = (
        parse_deal_rows(select_deal_columns(raw_df))
        .filter(has_error | col("account_name").isNotNull())
        .withColumn("outcome", when(has_error, "quarantine").otherwise("ledger"))
    )
    return (
        parsed_df.select(*_SINK_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .options(path=f"{output_dir}/deals", checkpointLocation=f"{output_dir}/_stream")
    )


def read_ingested_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the deal lines ingested so far."""
    return _read_outcome_partition(spark, output_dir, "ledger").select(*_LEDGER_COLUMNS)


def read_quarantined_workbooks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the path and error of each unreadable workbook."""
    return unreadable_files(_read_outcome_partition(spark, output_dir, "quarantine"))


def _read_outcome_partition(
    spark: SparkSession, output_dir: str, outcome: str
) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SINK_COLUMNS.items()
    )
    df = spark.read.schema(schema).parquet(f"{output_dir}/deals")
    return df.filter(col("outcome") == outcome)
