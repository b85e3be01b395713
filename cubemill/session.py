"""Spark session settings tuned for frequent small micro-batches. They do not affect results."""

from pyspark.sql import SparkSession

_SETTINGS = {
    # Each micro-batch runs the same few dozen plans, which overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Share the codegen cache across all streams in a session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a preconfigured builder. Master, memory and shuffle sizing are left to the cluster."""
    return SparkSession.builder.appName("cubemill").config(map=_SETTINGS)
