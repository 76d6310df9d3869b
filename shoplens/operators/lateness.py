"""How late messages reach their topic, to choose the watermark of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.time import epoch_ms, has_date, utc_date
from shoplens.operators.ingest import decode_events, decode_startups
from shoplens.session import materialize

# The delay that the alert stream's watermark allows.
DELAY_MS = 10_000
# Messages put in order by one task.
BLOCK = 1 << 18
MINUTE_MS = 60_000


def in_blocks(rows: DataFrame) -> DataFrame:
    """`rows` (source, seq, ...) dealt by seq into blocks of about `BLOCK` rows, however far
    apart their seqs lie; rows of one seq share a block. `rows` are read several times."""
    blocks = 1 + rows.count() // BLOCK
    return materialize(rows.repartitionByRange(blocks, "source", "seq")
                           .withColumn("block", F.spark_partition_id()))


def with_lateness(rows: DataFrame) -> DataFrame:
    """`rows` (source, seq, ts, ...) with late_ms: how far ts lies behind the largest ts before it.

    The largest ts before a message is taken within its block of messages, and over
    the largest ts of each earlier block, so no task orders a whole topic.
    """
    before = (Window.partitionBy("source", "block").orderBy("seq")
                    .rangeBetween(Window.unboundedPreceding, -1))
    blocks_before = (Window.partitionBy("source").orderBy("block")
                           .rowsBetween(Window.unboundedPreceding, -1))
    rows = in_blocks(rows)
    peaks = (rows.groupBy("source", "block").agg(F.max("ts").alias("peak"))
                 .select("source", "block", F.max("peak").over(blocks_before).alias("earlier")))
    peak = F.greatest("earlier", "within")
    return (rows.withColumn("within", F.max("ts").over(before))
                .join(F.broadcast(peaks), ["source", "block"])
                .withColumn("late_ms", F.greatest(F.coalesce(peak - F.col("ts"), F.lit(0)),
                                                  F.lit(0)))
                .drop("block", "within", "earlier"))


def daily_lateness(rows: DataFrame, delay: int = DELAY_MS) -> DataFrame:
    """(source, day, messages, late, max_late_ms, p99_late_ms) of rows with late_ms.

    `p99_late_ms` is the exact least lateness that 99% of the day's messages do
    not exceed. Messages are counted by lateness, then by minutes of lateness;
    only the minute in which the 99% are reached is looked at more closely.
    """
    day = ["source", "day"]
    counts = (rows.groupBy(*day, "late_ms").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("minute", F.floor(F.col("late_ms") / MINUTE_MS)))
    minutes = (counts.groupBy(*day, "minute")
                     .agg(F.sum("n").alias("n"), F.max("late_ms").alias("most"),
                          F.sum(F.when(F.col("late_ms") > delay, F.col("n")).otherwise(0))
                           .alias("late"))
                     .withColumn("upto", F.sum("n").over(Window.partitionBy(*day).orderBy("minute")))
                     .withColumn("messages", F.sum("n").over(Window.partitionBy(*day))))
    reached = F.col("upto") * 100 >= F.col("messages") * 99
    days = minutes.groupBy(*day).agg(
        F.sum("n").alias("messages"), F.sum("late").alias("late"), F.max("most").alias("max_late_ms"),
        F.min(F.when(reached, F.struct("minute", (F.col("upto") - F.col("n")).alias("before"))))
         .alias("at"))
    within = Window.partitionBy(*day, "minute").orderBy("late_ms")
    p99 = (counts.join(days.select(*day, "at.minute", "at.before", "messages"), [*day, "minute"])
                 .withColumn("upto", F.col("before") + F.sum("n").over(within))
                 .where(F.col("upto") * 100 >= F.col("messages") * 99)
                 .groupBy(*day).agg(F.min("late_ms").alias("p99_late_ms")))
    return days.join(p99, day).select(*day, "messages", "late", "max_late_ms", "p99_late_ms")


def topic_lateness(startup_msgs: DataFrame, event_msgs: DataFrame,
                   delay: int = DELAY_MS) -> DataFrame:
    """Lateness of both topics' decodable messages by the UTC day of their arrival."""
    def timed(decoded: DataFrame, source: str) -> DataFrame:
        return decoded.where(has_date("ts")).select(
            F.lit(source).alias("source"), "seq", "ts",
            utc_date(epoch_ms("arrived_at")).alias("day"))

    rows = (timed(decode_startups(startup_msgs, keep=("arrived_at",)), "startup_msgs")
            .unionByName(timed(decode_events(event_msgs, keep=("arrived_at",)), "event_msgs")))
    return daily_lateness(materialize(with_lateness(materialize(rows))), delay)
