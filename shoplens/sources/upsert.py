"""Keyed tables on plain Parquet: append-only writes, the latest row per key on read.

Plain Parquet has no MERGE. Instead of rewriting the partitions a batch
touches, every batch appends its rows tagged with a version (for orders their
place in the feed; for alerts the alert time), and readers keep the row with the highest version per key: one
aggregate grouped by key with a map-side partial step. Nothing is rewritten
or deleted, so a batch costs the same however large the table's days are,
and a batch replayed after a failure appends rows identical to its first
attempt's, which the read collapses into one. Compacting a table is writing
its latest rows to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, and the path as that system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def touched_days(rows: DataFrame, day_col: str) -> list:
    """The distinct days of a batch: a short list, the only thing collected to the driver."""
    return [r[0] for r in rows.select(day_col).distinct().collect()]


def append_rows(rows: DataFrame, table_path: str, day_col: str) -> None:
    """Append rows to a table partitioned by `day_col`."""
    rows.write.mode("append").partitionBy(day_col).parquet(table_path)


def append_rejects(rows: DataFrame, path: str) -> None:
    """Append a batch's rejected rows; a batch that runs twice appends copies."""
    rows.write.mode("append").parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected rows, each once, however often its batch was replayed."""
    return spark.read.parquet(path).distinct()


def latest_per_key(rows: DataFrame, key: str, version: list[str]) -> DataFrame:
    """One row per key: the one with the highest `version` (NULL versions lowest), all columns."""
    payload = [c for c in rows.columns if c != key]
    return (rows.groupBy(key)
                .agg(F.max_by(F.struct(*payload), F.struct(*version)).alias("r"))
                .select(key, *[F.col(f"r.{c}").alias(c) for c in payload]))
