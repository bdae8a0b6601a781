"""Helpers for the Spark session shuffle settings used by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_FILE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each job ends instead of waiting for garbage collection.

    Peak local disk usage for a chain of staged steps is then that of the largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(_FILE_CLEANUP_CONF)
    spark.conf.set(_FILE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_FILE_CLEANUP_CONF, previous_value)
