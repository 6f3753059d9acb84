"""Recommended Spark session configuration for the jobs."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to handle skewed keys, so it must stay enabled.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep generated code small enough to JIT-compile, and reuse it across jobs and micro-batches.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "lotlens") -> SparkSession.Builder:
    """Return a builder with the settings the jobs expect. Master, memory and partitions are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
