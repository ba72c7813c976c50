"""Spark session configuration tuned for these jobs. The library also works without it."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "recoup") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF``. The deployment sets master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
