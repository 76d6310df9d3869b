"""Streaming job: a stored report of active devices, orders and revenue per day and hour.

The dashboard's hourly figures are kept up to date instead of being worked out from
the whole history. A table beside the checkpoint remembers under which hour each
device-day and each order counts at present. A row that takes over, such as an earlier
launch that arrives late or an order's newer version, takes the former one's share out
again, also from another day, and adds its own. Each batch appends the sums of these
changes per day and hour; the report is the sum of all batches. The same batch run
again appends the same rows, which count once.

    python -m shoplens.streaming.hourly_report --launches IN --changes IN \\
        --stored-devices TABLE --stored-orders TABLE --table REPORT --checkpoint CP
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import activity, ingest, orders
from shoplens.operators.revenue import SUM_TYPE
from shoplens.schemas import DAU_TABLE_SCHEMA, ORDER_LOG_SCHEMA
from shoplens.session import build_session
from shoplens.sources.tables import PAGE_LOOKUPS
from shoplens.sources.topics import read_change_entries, read_topic, trigger_kwargs
from shoplens.sources.upsert import path_exists
from shoplens.streaming.running import run_to_end

TRIGGER = "3 seconds"
DEVICE, ORDER = "device", "order"
# Added to the rank of stored device-days, which no launch replaces.
STORED_FIRST = 1 << 60
# What counts for a device-day or an order: of several rows the highest rank does.
SHARE = "rank bigint, row_index int, day string, hour string, amounts int, cents bigint"
# Each row that took over, with the one that it replaced.
TAKEOVER = (f"batch bigint, kind string, key string, now struct<{SHARE}>, before struct<{SHARE}>")
# Parquet settings for finding single keys among the stored takeovers.
KEY_LOOKUP = {"parquet.bloom.filter.enabled#key": "true", "parquet.page.row.count.limit": "1000"}
REPORT = ("batch bigint, day string, hour string, devices bigint, orders bigint, "
          "amounts bigint, cents decimal(28,0)")


def device_shares(device_days: DataFrame, stored: bool = False) -> DataFrame:
    """Each launch's share in its day: the earliest counts, stored ones before all others."""
    rank = F.lit(STORED_FIRST if stored else 0) - F.col("ts")
    return device_days.select(
        F.lit(DEVICE).alias("kind"), F.concat_ws(" ", "log_date", "mid").alias("key"),
        rank.alias("rank"), F.lit(0).alias("row_index"), F.col("log_date").alias("day"),
        F.col("log_hour").alias("hour"), F.lit(0).alias("amounts"),
        F.lit(0).cast("bigint").alias("cents"))


def order_shares(rows: DataFrame) -> DataFrame:
    """Each order row's share: the highest version counts, rows without one come last."""
    cents = F.coalesce(F.col("total_amount") * 100, F.lit(0)).cast("bigint")
    return rows.select(
        F.lit(ORDER).alias("kind"), F.col("id").alias("key"),
        F.coalesce("seq", F.lit(-1)).cast("bigint").alias("rank"),
        F.coalesce("row_index", F.lit(-1)).alias("row_index"), F.col("create_date").alias("day"),
        F.col("create_hour").alias("hour"), F.col("total_amount").isNotNull().cast("int")
        .alias("amounts"), cents.alias("cents"))


def _counting(spark: SparkSession, shares: DataFrame, batch_id: int, path: str) -> DataFrame:
    """(kind, key, before): what earlier batches left counting, at least for the keys of `shares`."""
    stored = spark.read.schema(TAKEOVER).parquet(path).where(F.col("batch") < batch_id)
    keys = [r["key"] for r in shares.select("key").distinct().limit(PAGE_LOOKUPS + 1).collect()]
    if len(keys) <= PAGE_LOOKUPS:
        spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", PAGE_LOOKUPS)
        stored = stored.where(F.col("key").isin(keys))
    return stored.groupBy("kind", "key").agg(F.max("now").alias("before"))


def take_over(shares: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store which of the batch's rows replace those that counted so far; return the changes."""
    spark = shares.sparkSession
    share = F.struct(*[field.split()[0] for field in SHARE.split(", ")])
    best = shares.groupBy("kind", "key").agg(F.max(share).alias("now"))
    if path_exists(spark, path):
        best = best.join(_counting(spark, shares, batch_id, path), ["kind", "key"], "left")
    else:
        best = best.withColumn("before", F.lit(None).cast(f"struct<{SHARE}>"))
    version = [F.struct(f"{row}.rank", f"{row}.row_index") for row in ("now", "before")]
    (best.where(F.col("before").isNull() | (version[0] > version[1]))
         .select(F.lit(batch_id).cast("bigint").alias("batch"), "kind", "key", "now", "before")
         .sortWithinPartitions("key").write.mode("append").options(**KEY_LOOKUP)
         .partitionBy("batch").parquet(path))
    # A batch that runs again stores the same rows again.
    taken = spark.read.schema(TAKEOVER).parquet(path).where(F.col("batch") == batch_id).distinct()
    signed = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(row).alias("row"))
                       for sign, row in ((1, "now"), (-1, "before"))])
    return (taken.select("kind", F.explode(signed).alias("c"))
                 .select("kind", "c.row.day", "c.row.hour", "c.sign",
                         (F.col("c.sign") * F.col("c.row.amounts")).alias("amounts"),
                         (F.col("c.sign") * F.col("c.row.cents")).alias("cents"))
                 .where("day IS NOT NULL AND hour IS NOT NULL"))


def append_changes(changes: DataFrame, batch_id: int, table_path: str) -> None:
    """Add a batch's changes to the report, summed per day and hour."""
    of_order = F.col("kind") == F.lit(ORDER)
    sums = changes.groupBy("day", "hour").agg(
        F.coalesce(F.sum(F.when(~of_order, F.col("sign"))), F.lit(0)).alias("devices"),
        F.coalesce(F.sum(F.when(of_order, F.col("sign"))), F.lit(0)).alias("orders"),
        F.sum("amounts").alias("amounts"),
        F.sum(F.col("cents").cast("decimal(18,0)")).cast("decimal(28,0)").alias("cents"))
    (sums.withColumn("batch", F.lit(batch_id).cast("bigint")).coalesce(1)
         .write.mode("append").partitionBy("day").parquet(table_path))


def read_report(spark: SparkSession, table_path: str) -> DataFrame:
    """(day, hour, devices, orders, amount) of every hour with an active device or an order."""
    rows = spark.read.schema(REPORT).parquet(table_path).distinct()
    amount = F.sum("cents").cast("decimal(30,0)") * F.lit("0.01").cast("decimal(3,2)")
    return (rows.groupBy("day", "hour")
                .agg(F.sum("devices").alias("devices"), F.sum("orders").alias("orders"),
                     F.when(F.sum("amounts") > 0, amount).cast(SUM_TYPE).alias("amount"))
                .where("devices > 0 OR orders > 0"))


def start(shares: list[DataFrame], table_path: str, checkpoint: str, trigger: str = TRIGGER
          ) -> StreamingQuery:
    """Start the job over streams of device and order shares."""
    def process_batch(rows: DataFrame, batch_id: int) -> None:
        append_changes(take_over(rows, batch_id, f"{checkpoint}/counting"), batch_id, table_path)

    return (reduce(DataFrame.unionByName, shares).writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).queryName("hourly_report").start())


def feed_shares(launches: DataFrame, changes: DataFrame, database: str = orders.DATABASE
                ) -> list[DataFrame]:
    """Shares of the launch topic's messages and of the change feed's order inserts."""
    return [device_shares(activity.dated(ingest.decode_startups(launches))),
            order_shares(orders.to_order_rows(orders.feed_orders(changes, database)))]


def stored_shares(spark: SparkSession, devices: str, order_table: str,
                  devices_pattern: str | None = None, orders_pattern: str | None = None
                  ) -> list[DataFrame]:
    """Shares of the rows that earlier jobs stored, read as streams."""
    def stream(path, schema, pattern):
        reader = spark.readStream.schema(schema)
        return (reader.option("pathGlobFilter", pattern) if pattern else reader).parquet(path)

    return [device_shares(stream(devices, DAU_TABLE_SCHEMA, devices_pattern), stored=True),
            order_shares(stream(order_table, ORDER_LOG_SCHEMA, orders_pattern))]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--launches", required=True, help="message folder, or topic with --kafka")
    parser.add_argument("--changes", required=True, help="folder of change entries")
    parser.add_argument("--stored-devices", required=True)
    parser.add_argument("--stored-orders", required=True)
    parser.add_argument("--table", required=True, help="report location")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--database", default=orders.DATABASE)
    parser.add_argument("--kafka")
    parser.add_argument("--trigger", default=TRIGGER)
    args = parser.parse_args(argv)
    spark = build_session("hourly_report")
    shares = feed_shares(read_topic(spark, args.launches, args.kafka),
                         read_change_entries(spark, args.changes), args.database)
    shares += stored_shares(spark, args.stored_devices, args.stored_orders)
    run_to_end([start(shares, args.table, args.checkpoint, args.trigger)])


if __name__ == "__main__":
    main()
