"""Streaming job: the set of devices seen on each UTC day, with bounded state.

Launches are deduplicated on (day window, mid) behind an event-time
watermark. Keying on the one-day window of the event time (not on a derived
date string) lets Spark evict a day's keys once the watermark passes the
day's end, so state holds only the open days. Launches later than the
watermark are dropped: their device-day may then be missing, never doubled.

    python -m shoplens.streaming.seen_devices --input IN --table OUT --checkpoint CP
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.time import has_date, utc_date
from shoplens.operators import ingest
from shoplens.session import build_session
from shoplens.sources.topics import read_topic, trigger_kwargs

DELAY = "10 minutes"


def seen_device_days(launches: DataFrame, delay: str = DELAY) -> DataFrame:
    """(log_date, mid) once per device and UTC day, from a stream of decoded launches."""
    return (launches.where(has_date("ts")).withColumn("event_time", F.timestamp_millis("ts"))
                    .withWatermark("event_time", delay)
                    .withColumn("day", F.window("event_time", "1 day"))
                    .dropDuplicates(["day", "mid"])
                    .select(utc_date("ts").alias("log_date"), "mid"))


def start(spark: SparkSession, source: str, table_path: str, checkpoint: str,
          delay: str = DELAY, trigger: str = "3 seconds", kafka_servers: str | None = None,
          max_files_per_trigger: int | None = None,
          file_pattern: str | None = None) -> StreamingQuery:
    launches = ingest.decode_startups(read_topic(spark, source, kafka_servers,
                                                 max_files_per_trigger, file_pattern))
    return (seen_device_days(launches, delay).writeStream.format("parquet")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .partitionBy("log_date").outputMode("append")
            .trigger(**trigger_kwargs(trigger)).queryName("seen_devices").start())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--delay", default=DELAY)
    parser.add_argument("--kafka")
    parser.add_argument("--trigger", default="3 seconds")
    args = parser.parse_args(argv)
    spark = build_session("seen_devices")
    start(spark, args.input, args.table, args.checkpoint, args.delay, args.trigger,
          args.kafka).awaitTermination()


if __name__ == "__main__":
    main()
