"""SparkSession setup for jobs launched from the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so per-operator codegen is faster above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The legacy INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A stream killed while logging its first batch leaves a temporary file, which this check
    # mistakes for another query's checkpoint. Every query here has its own checkpoint directory.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
    # Merge duplicate change events within each partition before they reach the daily close's state store.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Job results do not depend on this configuration, so jobs can also run in a user-provided session.
    """
    builder = SparkSession.builder.appName("plumbline").config(
        map=_SPARK_CONF | dict(conf_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
