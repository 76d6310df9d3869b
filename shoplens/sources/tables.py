"""Batch readers and writers of the raw inputs and the stored tables.

Raw inputs live as `<folder>/<name>.parquet`; every read uses the fixed schema
of `shoplens.schemas`, so a partition folder such as `log_hour=09` or
`log_date=2026-03-01` keeps its text type instead of being inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import (ALERT_COLUMNS, ALERT_TABLE_SCHEMA, DAU_COLUMNS, DAU_TABLE_SCHEMA,
                              ORDER_COLUMNS, ORDER_LOG_SCHEMA, ORDER_VERSION, RAW_SCHEMAS)
from shoplens.sources.upsert import latest_per_key


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


# Raw inputs whose rows carry JSON text to parse: the costly per-row work.
MESSAGE_TABLES = {"log_posts", "startup_msgs", "event_msgs", "change_entries"}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    A large topic arrives in many file splits and is left alone; a few big
    row groups would otherwise parse every message in a handful of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Tables:
    """The raw inputs of one folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in MESSAGE_TABLES:
            return spread(read_raw(self.spark, self.folder, name))
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.folder, name)
        raise AttributeError(name)


def read_dau_table(spark: SparkSession, path: str) -> DataFrame:
    """The active-device table written by the DAU jobs (partitioned by log_date)."""
    return spark.read.schema(DAU_TABLE_SCHEMA).parquet(path).select(*DAU_COLUMNS)


def read_order_table(spark: SparkSession, path: str) -> DataFrame:
    """Current orders of the order table (partitioned by create_date): one row per id.

    The location holds every appended row; the one with the highest version
    is the order's current row, wherever its creation day lies.
    """
    rows = spark.read.schema(ORDER_LOG_SCHEMA).parquet(path)
    return latest_per_key(rows, "id", ORDER_VERSION).select(*ORDER_COLUMNS)


def read_alert_table(spark: SparkSession, path: str) -> DataFrame:
    """Current alerts of the alert table (partitioned by alert_date): the latest ts per alert_id."""
    rows = spark.read.schema(ALERT_TABLE_SCHEMA).parquet(path).select(*ALERT_COLUMNS)
    return latest_per_key(rows, "alert_id", ["ts"]).select(*ALERT_COLUMNS)


def day_filter(column: str, date: str | Column) -> Column:
    """Rows of one day; on a table partitioned by `column` this prunes partitions."""
    value = date if isinstance(date, Column) else F.lit(date)
    return F.col(column) == value


def scan_day(table: DataFrame, date: str, column: str = "log_date") -> DataFrame:
    """One day of a stored table, exactly as stored (repeats and NULLs kept)."""
    return table.where(day_filter(column, date))


def write_dau_table(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write active-device rows partitioned by log_date.

    Callers that write many days at once range-partition by (log_date, mid)
    first, so each task writes few, evenly sized files. Files are sorted by device
    and carry a Bloom filter of their devices, so that looking up a few devices
    reads a few pages however many are stored.
    """
    (rows.select(*DAU_COLUMNS).sortWithinPartitions("log_date", "mid").write.mode(mode)
         .options(**DEVICE_LOOKUP).partitionBy("log_date").parquet(path))


# Parquet settings for finding single devices: a membership filter per row group, and
# pages small enough to be read for one device.
DEVICE_LOOKUP = {"parquet.bloom.filter.enabled#mid": "true",
                 "parquet.page.row.count.limit": "1000"}
# Devices looked up page by page. Spark turns a list up to this long into nested
# comparisons, which Parquet can only take so deep; longer ones skip whole row groups.
PAGE_LOOKUPS = 300


def stored_device_days(table: DataFrame, days: list[str], devices: list[str]) -> DataFrame:
    """(log_date, mid) of the given devices on the given days of an active-device table.

    The devices reach the scan as one list. Row groups without any of them are
    skipped, and for up to `PAGE_LOOKUPS` devices all other pages as well.
    """
    table.sparkSession.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", PAGE_LOOKUPS)
    return (table.where(F.col("log_date").isin(days) & F.col("mid").isin(devices))
                 .select("log_date", "mid"))


def write_order_table(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Add order rows, with their version columns, partitioned by create_date.

    Missing version columns are written as NULL (rows of an earlier writer);
    NULL creation days go to the default partition.
    """
    versions = [F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in ORDER_VERSION]
    (rows.select(*ORDER_COLUMNS, *versions)
         .select(*[F.col(f.name).cast(f.dataType) for f in ORDER_LOG_SCHEMA.fields])
         .write.mode(mode).partitionBy("create_date").parquet(path))
