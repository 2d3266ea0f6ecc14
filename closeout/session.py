"""Recommended Spark configuration. It does not affect results, and any classic SparkSession works."""

from pyspark.sql import SparkSession

# Jobs consist of many short stages, so per-plan overhead matters.
SPARK_CONF = {
    # Iterations and micro-batches reuse generated classes, but one job exceeds the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each isolated session would recompile those classes, and every stream has its own session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site adds several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder configured with ``SPARK_CONF``, for applications that run only this library's jobs."""
    return SparkSession.builder.appName("closeout").config(map=SPARK_CONF)
