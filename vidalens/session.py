"""Spark session setup for the CLI. Library functions use the caller's session instead."""

from pyspark.sql import SparkSession


def build_session(app_name: str = "vidalens") -> SparkSession:
    """Get or create a session; master, memory and parallelism come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
