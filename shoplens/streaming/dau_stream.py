"""Streaming job: append each device's first launch of a UTC day to the active-device table.

Every micro-batch decodes the launch topic (rejects go to their own folder
with a reason), keeps each device-day's earliest launch of the batch, drops
device-days the table already holds for the batch's days (the table is the
seen set), and appends the rest, partitioned by log_date. Because the table
itself is the seen set, replaying a batch after a failure appends nothing
twice.

    python -m shoplens.streaming.dau_stream --input IN --table TABLE --checkpoint CP
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import activity, ingest
from shoplens.schemas import DAU_COLUMNS
from shoplens.session import build_session
from shoplens.sources.counts import Counter
from shoplens.sources.tables import read_dau_table, stored_device_days, write_dau_table
from shoplens.sources.topics import preview_stream, read_topic, trigger_kwargs
from shoplens.sources.upsert import append_rejects, path_exists, touched_days
from shoplens.streaming.running import run_to_end

TRIGGER = "3 seconds"
TOPIC = "app_startup"


# Devices of a batch looked up by name; a larger batch, such as a first backlog, is
# joined with the stored devices of its days instead.
LOOKUP_DEVICES = 10_000


def new_device_days(firsts: DataFrame, table_path: str) -> DataFrame:
    """First launches of the batch whose device-day the table does not hold yet.

    Only the batch's days and devices of the table are looked up, so a small batch
    costs about the same however many devices the day already has.
    """
    spark = firsts.sparkSession
    days = touched_days(firsts, "log_date")
    if not days or not path_exists(spark, table_path):
        return firsts
    stored = read_dau_table(spark, table_path)
    devices = [r["mid"] for r in firsts.select("mid").distinct().limit(LOOKUP_DEVICES + 1).collect()]
    if len(devices) <= LOOKUP_DEVICES:
        seen = stored_device_days(stored, days, devices)
    else:
        seen = stored.where(F.col("log_date").isin(days)).select(*activity.DEVICE_DAY)
    return firsts.join(seen.distinct(), activity.DEVICE_DAY, "left_anti")


def process_batch(batch: DataFrame, batch_id: int, table_path: str, rejects_path: str,
                  counter: Counter | None = None) -> None:
    batch = batch.persist()
    firsts = None
    try:
        if counter:
            counter.add(ingest.checked_messages(batch), batch_id)
        append_rejects(ingest.stream_rejects(batch, "startup_msgs"), rejects_path)
        firsts = (activity.first_startups(ingest.decode_startups(batch))
                  .select(*DAU_COLUMNS).persist())
        write_dau_table(new_device_days(firsts, table_path), table_path, mode="append")
    finally:
        if firsts is not None:
            firsts.unpersist()
        batch.unpersist()


def start(spark: SparkSession, source: str, table_path: str, checkpoint: str,
          rejects_path: str | None = None, trigger: str = TRIGGER,
          kafka_servers: str | None = None, max_files_per_trigger: int | None = None,
          file_pattern: str | None = None, counts_path: str | None = None
          ) -> StreamingQuery:
    """Start the job. `source` is a topic name with Kafka servers, else a folder of messages."""
    rejects = rejects_path or f"{table_path.rstrip('/')}_rejects"
    counter = Counter(counts_path, "dau_stream", checkpoint) if counts_path else None
    stream = read_topic(spark, source, kafka_servers, max_files_per_trigger, file_pattern)
    return (stream.writeStream
                  .foreachBatch(lambda df, bid: process_batch(df, bid, table_path, rejects,
                                                              counter))
                  .option("checkpointLocation", checkpoint)
                  .trigger(**trigger_kwargs(trigger))
                  .queryName("dau_stream")
                  .start())


def import_stored(stored: DataFrame, table_path: str) -> None:
    """Load rows stored by an earlier writer into the table location, partitioned by log_date."""
    write_dau_table(stored.repartitionByRange("log_date", "mid"), table_path, mode="append")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="message folder, or topic with --kafka")
    parser.add_argument("--table", required=True, help="active-device table location")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--rejects")
    parser.add_argument("--counts", help="table of rows read and rejected per batch")
    parser.add_argument("--kafka", help="Kafka bootstrap servers")
    parser.add_argument("--trigger", default=TRIGGER, help="interval or 'available-now'")
    parser.add_argument("--preview", type=int, default=0,
                        help="also print this many decoded launches of every batch")
    args = parser.parse_args(argv)
    spark = build_session("dau_stream")
    queries = [start(spark, args.input, args.table, args.checkpoint, args.rejects, args.trigger,
                     args.kafka, counts_path=args.counts)]
    if args.preview:
        launches = ingest.decode_startups(read_topic(spark, args.input, args.kafka))
        queries.append(preview_stream(launches, args.preview)
                       .trigger(**trigger_kwargs(args.trigger)).queryName("dau_preview").start())
    run_to_end(queries)


if __name__ == "__main__":
    main()
