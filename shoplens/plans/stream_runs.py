"""Replays of the streaming jobs over a folder of raw inputs, returning what they wrote.

Each function runs one job with the available-now trigger over the raw table
files (the message topics as delivered), into a fresh run folder under the
shared work folder, waits for it to finish and reads the written table back.
They exercise the same code paths as the long-running jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity, ingest
from shoplens.schemas import DAU_COLUMNS, ORDER_LOG_SCHEMA
from shoplens.session import run_folder
from shoplens.sources.counts import job_totals, read_counts
from shoplens.sources.tables import (Tables, read_alert_table, read_dau_table, read_order_table,
                                     table_path)
from shoplens.sources.topics import read_change_entries, read_topic
from shoplens.sources.upsert import is_folder
from shoplens.streaming import (alert_stream as alert_job, change_feed_relay as relay_job,
                                dau_stream as dau_job, device_registry as registry_job,
                                hourly_report as report_job,
                                log_collection as collector_job,
                                order_change_topic as change_topic_job,
                                order_stream as order_job,
                                order_topic_stream as order_topic_job,
                                seen_devices as seen_job)

NOW = "available-now"


def _files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder of a raw table's files and, where other tables lie there too, its file name.

    A raw table is a single file of the tables folder or a folder of files.
    """
    path = table_path(tables_dir, name)
    return (path, None) if is_folder(spark, path) else (tables_dir, os.path.basename(path))


def _finish(queries) -> None:
    for q in queries:
        if q is not None:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()


def dau_stream(spark: SparkSession, tables_dir: str, counts: str | None = None) -> DataFrame:
    """Rows the active-device stream appends to a table seeded with the stored rows."""
    run = run_folder(spark, "dau_stream")
    source, pattern = _files(spark, tables_dir, "startup_msgs")
    table = f"{run}/dau"
    stored = Tables(spark, tables_dir).dau_store
    dau_job.import_stored(stored, table)
    _finish([dau_job.start(spark, source, table, f"{run}/checkpoint", trigger=NOW,
                           file_pattern=pattern, counts_path=counts)])
    seeded = stored.select(*activity.DEVICE_DAY).distinct()
    appended = read_dau_table(spark, table).join(seeded, activity.DEVICE_DAY, "left_anti")
    return appended.select(*DAU_COLUMNS)


def _run_order_stream(spark: SparkSession, tables_dir: str, counts: str | None = None) -> str:
    """Location of an order table with the stored orders, after the job has read the feed."""
    run = run_folder(spark, "order_stream")
    source, pattern = _files(spark, tables_dir, "change_entries")
    table = f"{run}/orders"
    order_job.import_stored(Tables(spark, tables_dir).order_store, table)
    _finish([order_job.start(spark, source, table, f"{run}/checkpoint", trigger=NOW,
                             file_pattern=pattern, counts_path=counts)])
    return table


def order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole order table after the order stream upserts the feed into the stored orders."""
    return read_order_table(spark, _run_order_stream(spark, tables_dir))


def seen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(log_date, mid) pairs the seen-device stream writes."""
    run = run_folder(spark, "seen_devices")
    source, pattern = _files(spark, tables_dir, "startup_msgs")
    out = f"{run}/seen"
    _finish([seen_job.start(spark, source, out, f"{run}/checkpoint", trigger=NOW,
                            file_pattern=pattern)])
    return (spark.read.schema("mid string, log_date string").parquet(out)
                 .select("log_date", "mid"))


def log_collection(spark: SparkSession, tables_dir: str, counts: str | None = None) -> DataFrame:
    """Messages the collector published: (post_id, received_at, log_date, topic, value)."""
    run = run_folder(spark, "log_collection")
    source, pattern = _files(spark, tables_dir, "log_posts")
    topics = f"{run}/topics"
    _finish(collector_job.start(spark, source, f"{run}/archive", topics, f"{run}/rejects",
                                f"{run}/checkpoint", trigger=NOW,
                                file_pattern=pattern, counts_path=counts))
    schema = ("post_id bigint, received_at timestamp, log_date string, value string, "
              "topic string")
    return (spark.read.schema(schema).parquet(topics)
                 .select("post_id", "received_at", "log_date", "topic", "value"))


def archive_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily text archive of stamped logs; return its lines with their posts."""
    run = run_folder(spark, "archive_logs")
    lines = ingest.archive_lines(Tables(spark, tables_dir).log_posts)
    collector_job.write_archive(lines, f"{run}/archive")
    return lines


def change_feed_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the relay published on the order topic: (seq, row_index, value)."""
    run = run_folder(spark, "change_feed_relay")
    source, pattern = _files(spark, tables_dir, "change_entries")
    topics = f"{run}/topics"
    _finish([relay_job.start(spark, source, topics, f"{run}/checkpoint", trigger=NOW,
                             file_pattern=pattern)])
    return (spark.read.schema("seq bigint, row_index int, value string, topic string")
                 .parquet(topics).select("seq", "row_index", "value"))


def order_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole order table after the relay's order topic is upserted into the stored orders."""
    run = run_folder(spark, "order_topic_stream")
    source, pattern = _files(spark, tables_dir, "change_entries")
    table, topics = f"{run}/orders", f"{run}/topics"
    order_job.import_stored(Tables(spark, tables_dir).order_store, table)
    _finish([relay_job.start(spark, source, topics, f"{run}/relay", trigger=NOW,
                             file_pattern=pattern)])
    _finish([order_topic_job.start(spark, topics, table, f"{run}/checkpoint", trigger=NOW)])
    return read_order_table(spark, table)


def coupon_alert_stream(spark: SparkSession, tables_dir: str, counts: str | None = None
                        ) -> DataFrame:
    """The whole alert table after the alert stream has read the event topic to its end."""
    run = run_folder(spark, "coupon_alert_stream")
    source, pattern = _files(spark, tables_dir, "event_msgs")
    job = {"source": source, "table_path": f"{run}/alerts", "checkpoint": f"{run}/checkpoint",
           "file_pattern": pattern}
    _finish(alert_job.start(spark, trigger=NOW, counts_path=counts, **job))
    _finish([alert_job.close_windows(spark, **job)])
    return read_alert_table(spark, f"{run}/alerts")


def hourly_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report after the job has read both feeds on top of the stored tables."""
    run = run_folder(spark, "hourly_report")
    launches, changes, devices, orders = (
        _files(spark, tables_dir, name)
        for name in ("startup_msgs", "change_entries", "dau_store", "order_store"))
    feeds = report_job.feed_shares(
        read_topic(spark, launches[0], file_pattern=launches[1]),
        read_change_entries(spark, changes[0], file_pattern=changes[1]))
    stored = report_job.stored_shares(spark, devices[0], orders[0], devices[1], orders[1])
    _finish([report_job.start(feeds + stored, f"{run}/report", f"{run}/checkpoint", NOW)])
    return report_job.read_report(spark, f"{run}/report")


def order_change_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order change of the feed as published under its order id."""
    run = run_folder(spark, "order_change_topic")
    source, pattern = _files(spark, tables_dir, "change_entries")
    _finish([change_topic_job.start(spark, source, f"{run}/topics", f"{run}/checkpoint",
                                    trigger=NOW, file_pattern=pattern)])
    return change_topic_job.read_messages(spark, f"{run}/topics")


def device_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's profile after the launch topic is read on top of the stored launches."""
    run = run_folder(spark, "device_registry")
    stored = registry_job.stored_launches(spark, *_files(spark, tables_dir, "dau_store"))
    source, pattern = _files(spark, tables_dir, "startup_msgs")
    messages = read_topic(spark, source, file_pattern=pattern)
    _finish([registry_job.start(messages, stored, f"{run}/registry", f"{run}/checkpoint", NOW)])
    return registry_job.read_registry(spark, f"{run}/registry")


def stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the four feed jobs read, rejected, accepted and stored, counted while they run."""
    path = f"{run_folder(spark, 'stream_counts')}/counts"
    table = _run_order_stream(spark, tables_dir, path)
    written = spark.read.schema(ORDER_LOG_SCHEMA).parquet(table).where("seq IS NOT NULL")
    outputs = {"log_collection": log_collection(spark, tables_dir, path),
               "dau_stream": dau_stream(spark, tables_dir, path),
               "coupon_alert_stream": coupon_alert_stream(spark, tables_dir, path),
               "order_stream": written.select("id").distinct()}
    stored = None
    for job, rows in outputs.items():
        one = rows.agg(F.count(F.lit(1)).alias("stored_rows")).withColumn("job", F.lit(job))
        stored = one if stored is None else stored.unionByName(one)
    zero = F.lit(0).cast("bigint")
    return stored.join(job_totals(read_counts(spark, path)), "job", "left").select(
        "job", *[F.coalesce(c, zero).alias(c) for c in ("read_rows", "rejected_rows",
                                                        "accepted_rows", "stored_rows")])
