"""Export CSV datasets to fixed paths for consumers that do not read release manifests.

    <root>/<dataset>/part-*.csv
    <root>/_incoming/<id>/<dataset>/    staged output
    <root>/_replaced/<id>/<dataset>/    output superseded by a later delivery

All datasets are staged before any is moved into place, so a failure during computation leaves the
published data unchanged. A run interrupted between two moves is recovered by rerunning it. No data
is deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recoup.filesystem import FileSystem
from recoup.sinks.formats import READ_OPTIONS, save


class Delivery:
    """Stages and publishes the CSV datasets of a single run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._id = uuid.uuid4().hex[:12]
        self._is_written: dict[str, bool] = {}

    def write(self, dataset: str, df: DataFrame, **options: str) -> None:
        """Stage ``df`` as the dataset, passing ``options`` to Spark's CSV writer."""
        save(df, f"{self.root}/_incoming/{self._id}/{dataset}", "csv", **options)
        self._is_written[dataset] = True

    def withdraw(self, dataset: str) -> None:
        """Mark the published version of the dataset, if any, for archiving."""
        self._is_written[dataset] = False

    def read(self, dataset: str, schema: StructType | str, **options: str) -> DataFrame:
        """Read a dataset from its published path."""
        path = f"{self.root}/{dataset}"
        return self.spark.read.load(
            path, "csv", schema, **READ_OPTIONS["csv"] | options
        )

    def move_into_place(self) -> None:
        """Archive replaced or withdrawn datasets and move staged ones to their final paths."""
        fs = FileSystem(self.spark, self.root)
        for dataset, is_written in self._is_written.items():
            if fs.exists(dataset):
                fs.move(dataset, f"_replaced/{self._id}/{dataset}")
            if is_written:
                fs.move(f"_incoming/{self._id}/{dataset}", dataset)
        FileSystem(self.spark, f"{self.root}/_incoming/{self._id}").remove_root()


@contextmanager
def delivery(spark: SparkSession, root: str) -> Iterator[Delivery]:
    """Yield a ``Delivery`` and publish its datasets if the block exits without an error."""
    pending_delivery = Delivery(spark, root)
    yield pending_delivery
    pending_delivery.move_into_place()
