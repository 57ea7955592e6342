"""SparkSession configuration for the command-line jobs. The operators work with any session."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "coterie") -> SparkSession.Builder:
    """Return a builder with the library's settings. The caller configures master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
