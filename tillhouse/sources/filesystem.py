"""Path and directory helpers for any Hadoop file system available to the Spark session."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def list_names(
    spark: SparkSession, directory: str, cached_names: Sequence[str] = ()
) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it is missing.

    Fetching each name takes several JVM calls, so ``cached_names`` is reused when its length
    matches the number of entries. All cached names are assumed to still exist.
    """
    file_system, path = resolve_path(spark, directory)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    if len(entries) == len(cached_names):
        return list(cached_names)
    return [entry.getPath().getName() for entry in entries]


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
