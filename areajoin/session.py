"""Recommended Spark session configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Clean up checkpoints once no plan references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python stack trace for each expression node triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share much of their generated code, so a larger cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings, which later ``config`` calls can override."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
