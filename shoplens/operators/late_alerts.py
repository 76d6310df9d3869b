"""Alerts that change once events are counted that came too late for the live job.

The live job leaves out events behind its watermark. They are found again in the
topic's history, and only the device minutes whose windows they can touch are
worked out anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import has_date
from shoplens.operators import alerts
from shoplens.operators.lateness import DELAY_MS, with_lateness
from shoplens.session import materialize

# Minutes that a window reaches beyond its own.
REACH = alerts.WINDOW_MS // alerts.MINUTE_MS
ALERT = ["mid", "uids", "item_ids", "events", "ts"]


def with_late(events: DataFrame, delay: int = DELAY_MS) -> DataFrame:
    """Decoded events with `late`: behind the watermark on arrival, or at a time without a day.

    `delay` is how far, in milliseconds, an event may lie behind the latest one
    delivered before it.
    """
    events = events.select(*alerts.EVENT_COLUMNS)
    dated = with_lateness(materialize(events.where(has_date("ts"))
                                      .withColumn("source", F.lit("events"))))
    undated = events.where(~has_date("ts")).withColumn("late", F.lit(True))
    return dated.select(*events.columns, (F.col("late_ms") > delay).alias("late")).union(undated)


def _minutes(events: DataFrame, first: int, last: int) -> DataFrame:
    """(mid, minute) around the events, from `first` to `last` minutes after their own."""
    around = F.sequence(_minute() + first, _minute() + last)
    return events.select("mid", F.explode(around).alias("minute")).distinct()


def _minute() -> Column:
    ts, size = F.col("ts"), F.lit(alerts.MINUTE_MS)
    return F.call_function("div", ts - F.pmod(ts, size), size)


def touched_alerts(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of the alerts that late events can touch, and the events those alerts depend on."""
    counted = events.where(F.col("ts").between(-alerts.LAST_WINDOW_MS, alerts.LAST_WINDOW_MS))
    late = counted.where("late")
    ids = _minutes(late, 0, REACH).select(
        F.concat_ws("_", "mid", F.col("minute").cast("string")).alias("alert_id"))
    near = (counted.withColumn("minute", _minute())
                   .join(_minutes(late, -REACH, REACH), ["mid", "minute"], "left_semi")
                   .drop("minute"))
    return materialize(ids), materialize(near)


def alert_changes(live: DataFrame, full: DataFrame) -> DataFrame:
    """(alert_id, change, mid, uids, item_ids, events, ts) where two sets of alerts differ.

    'added' and 'changed' alerts come as in `full`, 'removed' ones as in `live`.
    """
    sides = (full.select("alert_id", F.struct(*ALERT).alias("new"))
                 .join(live.select("alert_id", F.struct(*ALERT).alias("old")), "alert_id", "full"))
    change = (F.when(F.col("old").isNull(), F.lit("added"))
               .when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    row = F.coalesce("new", "old")
    return (sides.where(~F.col("old").eqNullSafe(F.col("new")))
                 .select("alert_id", change.alias("change"), *[row[c].alias(c) for c in ALERT]))


def alert_repair(events: DataFrame, delay: int = DELAY_MS) -> DataFrame:
    """What late events change in the alerts found without them."""
    ids, near = touched_alerts(with_late(events, delay))
    full = alerts.alert_backfill(near).join(ids, "alert_id", "left_semi")
    live = alerts.alert_backfill(near.where("NOT late")).join(ids, "alert_id", "left_semi")
    return alert_changes(live, full)


def repaired(stored: DataFrame, ids: DataFrame, near: DataFrame) -> DataFrame:
    """Stored alerts with those touched by late events as they are with all events counted."""
    full = alerts.alert_backfill(near).join(ids, "alert_id", "left_semi")
    return stored.join(ids, "alert_id", "left_anti").unionByName(full.select(*stored.columns))
