"""Sessions: in-app events attributed to the launch they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.time import MS_PER_DAY
from shoplens.operators.alerts import CLICK, COUPON
from shoplens.operators.ingest import (decode_events, decode_startups, first_copies,
                                       with_text_key)


def launch_sessions(startup_msgs: DataFrame, event_msgs: DataFrame) -> DataFrame:
    """Both topics' messages as sessions: one row per launch, copies of a message counted once.

    See `attribute_events` for the columns.
    """
    launches = decode_startups(with_text_key(startup_msgs), keep=("text_key",))
    events = decode_events(with_text_key(event_msgs), keep=("text_key",))
    return attribute_events(
        first_copies(launches.select("text_key", "seq", "mid", "uid", "ts")),
        first_copies(events.where(F.col("event_id").isNotNull())
                           .select("text_key", "seq", "mid", "uid", "ts", "event_id")))


def attribute_events(launches: DataFrame, events: DataFrame) -> DataFrame:
    """(seq, mid, uid, ts, events, claims, views, unseen_claims, last_ts), one row per launch.

    An event belongs to the latest launch of its device and account that is not
    after it (ties: the highest seq); two NULL accounts match. `unseen_claims`
    are the coupon claims before the session's first product view.

    Events are first attributed and counted inside each day of a device and
    account. What is left over, a day's events before its first launch, is one
    row of counts, which then goes to the last launch of the days before. So no
    task orders more than one day of an account's events.
    """
    columns = ["mid", "uid", "ts", "seq"]
    rows = (launches.select(*columns, F.lit(None).cast("string").alias("event_id"))
                    .unionByName(events.select(*columns, "event_id"))
                    .withColumn("day", F.floor(F.col("ts") / MS_PER_DAY)))
    is_event = F.col("event_id").isNotNull()
    claim, view = F.col("event_id") == F.lit(COUPON), F.col("event_id") == F.lit(CLICK)

    # At equal times launches come before events.
    order = ["ts", is_event, "seq"]
    in_day = Window.partitionBy("mid", "uid", "day").orderBy(*order)
    in_part = Window.partitionBy("mid", "uid", "day", "launch").orderBy(*order)
    parts = (rows.withColumn("launch", F.last(F.when(~is_event, F.struct("ts", "seq")),
                                              ignorenulls=True).over(in_day))
                 .withColumn("viewed", F.count(F.when(view, 1)).over(in_part) > 0)
                 .groupBy("mid", "uid", "day", "launch")
                 .agg(F.count("event_id").alias("events"), F.count_if(claim).alias("claims"),
                      F.count_if(view).alias("views"),
                      F.count_if(claim & ~F.col("viewed")).alias("unseen"),
                      F.max(F.when(is_event, F.col("ts"))).alias("last_ts")))

    over_days = Window.partitionBy("mid", "uid").orderBy("day", "launch")
    earlier = (Window.partitionBy("mid", "uid", "launch").orderBy("day")
                     .rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("launch", F.last("launch", ignorenulls=True).over(over_days))
                 .where(F.col("launch").isNotNull())
                 .withColumn("viewed", F.coalesce(F.sum("views").over(earlier), F.lit(0)) > 0)
                 .groupBy("mid", "uid", "launch")
                 .agg(F.sum("events").alias("events"), F.sum("claims").alias("claims"),
                      F.sum("views").alias("views"),
                      F.sum(F.when(F.col("viewed"), 0).otherwise(F.col("unseen")))
                       .alias("unseen_claims"),
                      F.max("last_ts").alias("last_ts"))
                 .select("launch.seq", "mid", "uid", "launch.ts", "events", "claims", "views",
                         "unseen_claims", "last_ts"))
