"""Intermediate tables of a job, stored compressed in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete shuffle files as soon as the query that wrote them has ended.

    Otherwise they stay until the garbage collector finds them, and a job of
    many steps holds the shuffles of all of them at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Lets Python workers get their rows in batches of about `size`.

    An executor holds each batch several times over: in its own buffers, which
    grow by doubling, and in the worker.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


class Scratch:
    """A new folder for tables that one job reads several times and then drops."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, run_folder(spark, name), 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows to a table of their own and read them back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self) -> None:
        """Delete this job's folder; results must not read from it any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
