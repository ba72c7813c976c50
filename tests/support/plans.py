"""Helpers for inspecting Spark query plans and execution."""

import io
import re
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from types import ModuleType
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(df: DataFrame) -> int:
    """Execute the DataFrame and count the shuffle stages in its final plan."""
    df.collect()
    return len(
        re.findall(r"^\(\d+\) ShuffleQueryStage", get_physical_plan(df), re.MULTILINE)
    )


def get_staging_broadcast_columns(
    module: ModuleType, job: Callable[[], object]
) -> set[str]:
    """Run ``job`` and return the broadcast columns in the plans of tables staged by ``module``."""
    with patch.object(module, "stage", wraps=module.stage) as stage_spy:
        job()
    assert stage_spy.called
    plans = "".join(
        get_physical_plan(call.args[0]) for call in stage_spy.call_args_list
    )
    broadcast_inputs = re.findall(r"BroadcastExchange\nInput .*", plans)
    return set(re.findall(r"(\w+)#", " ".join(broadcast_inputs)))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_max_task_row_share(df: DataFrame) -> float:
    """Measure partition skew as the largest fraction of rows produced by a single task."""
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()
