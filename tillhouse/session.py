"""Spark session setup, tuned for the warehouse jobs.

These settings only affect performance; the jobs produce the same results in any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
_STARTUP_CONFIG = {
    # A load generates more distinct classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster, ``spark-submit`` or the caller can override.
_DEFAULT_CONFIG = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting orders when every product partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def get_spark_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for name, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
