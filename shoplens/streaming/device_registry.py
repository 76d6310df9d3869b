"""Streaming job: one profile per device, with its first, last and number of active days.

State holds each device's days and latest launch, so that a batch only touches the
devices in it, however many launches came before. The registry table gets the new
profile of each touched device; readers keep the latest one. Launches that arrive
late, twice or in another order give the same profiles.

    python -m shoplens.streaming.device_registry --input IN --stored-devices TABLE \\
        --table REGISTRY --checkpoint CP
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import activity, ingest
from shoplens.schemas import DAU_TABLE_SCHEMA
from shoplens.session import build_session
from shoplens.sources.topics import read_topic, trigger_kwargs
from shoplens.sources.upsert import latest_per_key
from shoplens.streaming.running import run_to_end

TRIGGER = "3 seconds"
LAUNCH = ["mid", "log_date", "ts", "os", "version"]
PROFILE = ("mid string, first_day string, last_day string, active_days bigint, last_ts bigint, "
           "os string, version string, batch bigint")


def profiles(launches: DataFrame) -> DataFrame:
    """(mid, first_day, last_day, active_days, last_ts, os, version) of (mid, log_date, ts, ...) rows.

    `os` and `version` are those of the latest launch; of several at the same time
    the smallest text counts, NULL last.
    """
    def latest(name: str) -> Column:
        return F.min_by(name, F.struct(-F.col("ts"), F.col(name).isNull(), F.col(name))).alias(name)

    return launches.groupBy("mid").agg(
        F.min("log_date").alias("first_day"), F.max("log_date").alias("last_day"),
        F.size(F.collect_set("log_date")).cast("bigint").alias("active_days"),
        F.max("ts").alias("last_ts"), latest("os"), latest("version"))


def stored_launches(spark: SparkSession, path: str, file_pattern: str | None = None) -> DataFrame:
    """Rows of an active-device table as a stream."""
    reader = spark.readStream.schema(DAU_TABLE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(path).select(*LAUNCH)


def start(messages: DataFrame, stored: DataFrame, table_path: str, checkpoint: str,
          trigger: str = TRIGGER) -> StreamingQuery:
    """Start the job over a stream of launch messages, on top of stored launches."""
    launches = activity.dated(ingest.decode_startups(messages)).select(*LAUNCH).union(stored)

    def store(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch", F.lit(batch_id).cast("bigint"))
                .write.mode("append").parquet(table_path))

    return (profiles(launches).writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).queryName("device_registry").start())


def read_registry(spark: SparkSession, table_path: str) -> DataFrame:
    """The current profile of every device."""
    rows = spark.read.schema(PROFILE).parquet(table_path)
    return latest_per_key(rows, "mid", ["batch"]).drop("batch")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="message folder, or topic with --kafka")
    parser.add_argument("--stored-devices", required=True, help="active-device table")
    parser.add_argument("--table", required=True, help="registry location")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--kafka")
    parser.add_argument("--trigger", default=TRIGGER)
    args = parser.parse_args(argv)
    spark = build_session("device_registry")
    run_to_end([start(read_topic(spark, args.input, args.kafka),
                      stored_launches(spark, args.stored_devices), args.table, args.checkpoint,
                      args.trigger)])


if __name__ == "__main__":
    main()
