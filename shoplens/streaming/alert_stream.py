"""Streaming job: coupon-abuse alerts over sliding event-time windows, upserted by alert id.

At most one alert is kept per device and minute: that of the latest alerting
window that ends in the minute. So events are decoded once, stamped with their
event time, and gathered per device and minute, each minute with the events of
all windows that end in it. An event belongs to six such minutes, where single
five-second windows would keep it sixty times. In append mode a minute is
emitted once, when the watermark (10 seconds behind) has passed its last
window, so a later click can still veto its alert until then. Emitted alerts
are appended to the alert table (partitioned by the alert's UTC day); a
replayed batch appends equal rows, which readers of the table collapse into
one. Alerts are never retracted. State lives in the RocksDB store and is
dropped as the watermark moves on. A second query writes the messages that
cannot be decoded, with a reason.

    python -m shoplens.streaming.alert_stream --input IN --table TABLE --checkpoint CP

Windows of the last minutes stay open for events that may still come. When the
input is complete, `--trigger available-now --close-windows` reads what is left
of it and then closes them all.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.time import has_date, utc_date
from shoplens.operators import alerts, ingest
from shoplens.schemas import ALERT_COLUMNS
from shoplens.session import build_session
from shoplens.sources.counts import Counter
from shoplens.sources.topics import preview_stream, read_topic, trigger_kwargs
from shoplens.sources.upsert import append_rows
from shoplens.streaming.running import run_to_end

TRIGGER = "5 seconds"
WATERMARK = "10 seconds"
NOW = "available-now"

# From the start of a minute's first window to the end of its last one.
REACH_MS = alerts.WINDOW_MS + alerts.MINUTE_MS - alerts.SLIDE_MS
# Event time that closes all windows: 2100-01-01 00:00 UTC in epoch milliseconds.
END_OF_INPUT_MS = 4_102_444_800_000
END_SCHEMA = "ts bigint"


def device_minutes(events: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """(mid, window, evs, click_before, click_after): each device's windows ending in a minute.

    Windows are five minutes long, whole minutes, so a minute's first window
    starts on a whole minute too. `evs` are the events of all its windows but product
    clicks, as no alert's window holds any. Of these only two times are kept: the last
    one before the end of the minute's first window, and the first one after that. Only
    coupon claims keep their account and item.

    Grouping sorts the six copies of every event that a task holds. So the events
    are first dealt out by device and hour: a backlog in a few large files is then
    copied in as many tasks as the shuffle has partitions, and a busy device in several.
    """
    kind = F.col("event_id")
    claim, click = kind == F.lit(alerts.COUPON), kind == F.lit(alerts.CLICK)
    event = F.struct("ts", "seq", "event_id", F.when(claim, F.col("uid")).alias("uid"),
                     F.when(claim, F.col("item_id")).alias("item_id"))
    minute = F.window("event_time", f"{REACH_MS} milliseconds", f"{alerts.MINUTE_MS} milliseconds")
    clicked, first_end = F.col("clicked"), F.unix_millis("window.start") + alerts.WINDOW_MS
    return (events.where(has_date("ts"))
                  .select("mid", F.timestamp_millis("ts").alias("event_time"),
                          F.when(~click, event).alias("event"),
                          F.when(click, F.col("ts")).alias("clicked"))
                  .withWatermark("event_time", watermark)
                  .repartition("mid", F.date_trunc("hour", "event_time"))
                  .select("mid", minute.alias("window"), "event", "clicked")
                  .groupBy("mid", "window")
                  .agg(F.collect_list("event").alias("evs"),
                       F.max(F.when(clicked < first_end, clicked)).alias("click_before"),
                       F.min(F.when(clicked >= first_end, clicked)).alias("click_after")))


def _claimed(evs: Column, field: str) -> Column:
    """Distinct values of a field of the coupon claims, in text order."""
    claims = F.filter(evs, lambda e: (e["event_id"] == F.lit(alerts.COUPON))
                      & e[field].isNotNull())
    return F.array_sort(F.array_distinct(F.transform(claims, lambda e: e[field])))


def minute_alerts(minutes: DataFrame, min_accounts: int = alerts.MIN_ACCOUNTS) -> DataFrame:
    """The alert of each device and minute: that of its latest alerting window, if any alerts."""
    def inside(end: Column) -> Column:
        return F.filter("evs", lambda e: (e["ts"] >= end - alerts.WINDOW_MS) & (e["ts"] < end))

    def is_alert(end: Column) -> Column:
        clicked = (F.coalesce(F.col("click_before") >= end - alerts.WINDOW_MS, F.lit(False))
                   | F.coalesce(F.col("click_after") < end, F.lit(False)))
        return (F.size(_claimed(inside(end), "uid")) >= min_accounts) & ~clicked

    last = F.unix_millis("window.end")
    ends = F.sequence(last - (alerts.MINUTE_MS - alerts.SLIDE_MS), last,
                      F.lit(alerts.SLIDE_MS).cast("bigint"))
    ts = F.col("ts")
    return (minutes.where(F.size(_claimed(F.col("evs"), "uid")) >= min_accounts)
                   .select("mid", "evs", F.array_max(F.filter(ends, is_alert)).alias("ts"))
                   .where(ts.isNotNull())
                   .select("mid", "ts", F.array_sort(inside(ts)).alias("evs"))
                   .select(alerts.alert_key(F.col("mid"), ts).alias("alert_id"), "mid",
                           _claimed(F.col("evs"), "uid").alias("uids"),
                           _claimed(F.col("evs"), "item_id").alias("item_ids"),
                           F.col("evs.event_id").alias("events"), "ts"))


def process_batch(minutes: DataFrame, table_path: str, min_accounts: int) -> None:
    found = minute_alerts(minutes, min_accounts)
    append_rows(found.select(*ALERT_COLUMNS).withColumn("alert_date", utc_date("ts")),
                table_path, "alert_date")


def _end_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/end_of_input"


def _start_alerts(raw: DataFrame, table_path: str, checkpoint: str, trigger: str,
                  min_accounts: int, watermark: str) -> StreamingQuery:
    """The alert query over the topic and the job's own end-of-input signal."""
    spark, end = raw.sparkSession, _end_folder(checkpoint)
    spark.createDataFrame([], END_SCHEMA).write.mode("ignore").parquet(end)
    events = ingest.decode_events(raw).select(*alerts.EVENT_COLUMNS).unionByName(
        spark.readStream.schema(END_SCHEMA).parquet(end), allowMissingColumns=True)
    return (device_minutes(events, watermark).writeStream.outputMode("append")
            .foreachBatch(lambda df, _: process_batch(df, table_path, min_accounts))
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/alerts")
            .trigger(**trigger_kwargs(trigger)).queryName("coupon_alerts").start())


def start(spark: SparkSession, source: str, table_path: str, checkpoint: str,
          rejects_path: str | None = None, trigger: str = TRIGGER,
          kafka_servers: str | None = None, min_accounts: int = alerts.MIN_ACCOUNTS,
          watermark: str = WATERMARK, max_files_per_trigger: int | None = None,
          file_pattern: str | None = None, counts_path: str | None = None
          ) -> list[StreamingQuery]:
    """Start the alert query, the rejects query and, with `counts_path`, the counting query."""
    raw = read_topic(spark, source, kafka_servers, max_files_per_trigger, file_pattern)
    rejects = rejects_path or f"{table_path.rstrip('/')}_rejects"
    main_query = _start_alerts(raw, table_path, checkpoint, trigger, min_accounts, watermark)
    reject_query = (ingest.stream_rejects(raw, "event_msgs").writeStream.format("parquet")
                    .option("path", rejects)
                    .option("checkpointLocation", f"{checkpoint.rstrip('/')}/rejects")
                    .trigger(**trigger_kwargs(trigger)).queryName("event_rejects").start())
    queries = [main_query, reject_query]
    if counts_path:
        counter = Counter(counts_path, "coupon_alert_stream", checkpoint)
        queries.append(counter.start(ingest.checked_messages(raw), trigger))
    return queries


def close_windows(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  kafka_servers: str | None = None, min_accounts: int = alerts.MIN_ACCOUNTS,
                  watermark: str = WATERMARK, file_pattern: str | None = None) -> StreamingQuery:
    """Emit the alerts of all windows still open, after `start` has read the whole input.

    Events that reach the same checkpoint later count as late and raise no alerts.
    """
    (spark.createDataFrame([(END_OF_INPUT_MS,)], END_SCHEMA)
          .write.mode("append").parquet(_end_folder(checkpoint)))
    return _start_alerts(read_topic(spark, source, kafka_servers, file_pattern=file_pattern),
                         table_path, checkpoint, NOW, min_accounts, watermark)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--rejects")
    parser.add_argument("--counts", help="table of rows read and rejected per batch")
    parser.add_argument("--kafka")
    parser.add_argument("--trigger", default=TRIGGER)
    parser.add_argument("--min-accounts", type=int, default=alerts.MIN_ACCOUNTS)
    parser.add_argument("--preview", type=int, default=0,
                        help="also print this many decoded events of every batch")
    parser.add_argument("--close-windows", action="store_true",
                        help="the input is complete: close every window after reading it")
    args = parser.parse_args(argv)
    if args.close_windows and args.trigger != NOW:
        parser.error(f"--close-windows needs --trigger {NOW}")
    spark = build_session("coupon_alert_stream")
    queries = start(spark, args.input, args.table, args.checkpoint, args.rejects, args.trigger,
                    args.kafka, args.min_accounts, counts_path=args.counts)
    if args.preview:
        events = ingest.decode_events(read_topic(spark, args.input, args.kafka))
        queries.append(preview_stream(events, args.preview)
                       .trigger(**trigger_kwargs(args.trigger))
                       .queryName("alert_preview").start())
    run_to_end(queries)
    if args.close_windows:
        run_to_end([close_windows(spark, args.input, args.table, args.checkpoint, args.kafka,
                                  args.min_accounts)])


if __name__ == "__main__":
    main()
