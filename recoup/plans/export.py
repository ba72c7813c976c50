"""Export the detail ledgers as CSV and compute control totals from the exported files."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, to_date, to_json
from pyspark.sql.types import StringType, StructField, StructType

from recoup import vocabulary as words
from recoup.functions.columns import sum_counts
from recoup.functions.dates import timestamp_to_date, month_start
from recoup.functions.money import MONEY, sum_money
from recoup.ledgers.books import Books
from recoup.operators.frames import rename_columns, union_by_name
from recoup.parallel import run_in_parallel
from recoup.sinks.delivery import Delivery, delivery
from recoup.sinks.formats import CSV_DATE_FORMAT


@dataclass(frozen=True)
class _Dataset:
    """A ledger with a ``date`` column, its display headers and the name of its amount column."""

    name: str
    rows: DataFrame
    titles: dict[str, str]
    amount: str | None


def export_ledgers(books: Books, output_dir: str) -> DataFrame:
    """Write the five ledgers to ``output_dir/<name>`` and return their monthly control totals."""
    books.stage_roster()
    upgrades = books.noticed_upgrades.withColumn(
        "date", timestamp_to_date("upgraded_at")
    )
    dispatch = books.dispatch.withColumn("extra", to_json("extra"))
    datasets = [
        _Dataset("all_deals", books.deals, words.DEAL_TITLES, "amount"),
        _Dataset("upgrades", upgrades, words.DEAL_TITLES, None),
        _Dataset("ads", books.ads, words.AD_TITLES, "total_income"),
        _Dataset("dispatch", dispatch, words.DISPATCH_TITLES, "amount"),
        _Dataset("novel", books.novel, words.NOVEL_TITLES, "amount"),
    ]
    with delivery(books.spark, output_dir) as folders:
        run_in_parallel(
            books.spark, *[partial(_write, folders, dataset) for dataset in datasets]
        )
    return _monthly_totals(
        union_by_name(*[_read_back(folders, dataset) for dataset in datasets])
    )


def _write(folders: Delivery, dataset: _Dataset) -> None:
    folders.write(dataset.name, rename_columns(dataset.rows, dataset.titles))


def _read_back(folders: Delivery, dataset: _Dataset) -> DataFrame:
    """Read the date and amount of each exported row, leaving the date as an unparsed string."""
    schema = StructType(
        [
            StructField(
                dataset.titles.get(name, name),
                StringType() if name == "date" else dtype,
            )
            for name, dtype in (
                (field.name, field.dataType) for field in dataset.rows.schema
            )
        ]
    )
    exported_df = folders.read(dataset.name, schema).toDF(*dataset.rows.columns)
    amount = col(dataset.amount) if dataset.amount else lit(None).cast(MONEY)
    return exported_df.select(
        lit(dataset.name).alias("dataset"), "date", amount.alias("amount")
    )


def _monthly_totals(df: DataFrame) -> DataFrame:
    daily = df.groupBy("dataset", "date").agg(
        count("*").alias("row_count"),
        count_if(isnull("amount")).alias("null_amounts"),
        sum_money("amount").alias("amount"),
    )
    return daily.groupBy(
        "dataset", month_start(to_date("date", CSV_DATE_FORMAT)).alias("month")
    ).agg(
        sum_counts("row_count").alias("row_count"),
        sum_counts("null_amounts").alias("null_amounts"),
        sum_money("amount").alias("amount"),
        F.min("date").alias("first_date"),
    )
