"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Codegen produces several hundred classes per run, and streaming queries reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "stockstrata") -> SparkSession:
    """Start a session; master, memory and ``spark.checkpoint.dir`` are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
