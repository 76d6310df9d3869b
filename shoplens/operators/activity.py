"""Daily active devices: first launches, the active-device table and its day counts.

A device is active on a UTC day when it launched the app that day. The
active-device table holds one row per (log_date, mid): the device's first
launch of the day. It doubles as the seen set that keeps later launches out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.time import event_time, has_date, utc_date, utc_hour
from shoplens.schemas import DAU_COLUMNS

DEVICE_DAY = ["log_date", "mid"]


def with_log_time(launches: DataFrame) -> DataFrame:
    """(seq, ts, event_time, log_date, log_hour) of each launch, UTC, from epoch ms."""
    return launches.select(
        "seq", "ts", event_time("ts").alias("event_time"),
        utc_date("ts").alias("log_date"), utc_hour("ts").alias("log_hour"))


def dated(launches: DataFrame) -> DataFrame:
    """Launch rows with log_date and log_hour added; launches at times without a day are left out."""
    return launches.where(has_date("ts")).withColumn("log_date", utc_date("ts")).withColumn("log_hour", utc_hour("ts"))


def first_startups(launches: DataFrame) -> DataFrame:
    """Each device's earliest launch of each UTC day, whole row; ties go to the lowest seq.

    A single aggregate keyed on (log_date, mid) with a partial, map-side step:
    a device launching many times a day contributes one row per map task to
    the shuffle, not one per launch.
    """
    rows = dated(launches)
    payload = [c for c in rows.columns if c not in DEVICE_DAY]
    first = F.min_by(F.struct(*payload), F.struct("ts", "seq"))
    return (rows.groupBy(*DEVICE_DAY).agg(first.alias("r"))
                .select(*DEVICE_DAY, *[F.col(f"r.{c}").alias(c) for c in payload]))


def unseen_devices(launches: DataFrame, stored: DataFrame) -> DataFrame:
    """(seq, mid, log_date, ts) of launches whose device-day is not in the stored table.

    A left anti join on (log_date, mid). The stored side is reduced to its
    distinct keys first; its size grows with history, so no broadcast is
    forced and adaptive execution picks broadcast only when it measures small.
    """
    seen = stored.select(*DEVICE_DAY).distinct()
    return (dated(launches).join(seen, DEVICE_DAY, "left_anti")
            .select("seq", "mid", "log_date", "ts"))


def launches_as_rows(launches: DataFrame) -> DataFrame:
    """Launches in the active-device table's columns, with seq kept for ordering."""
    return dated(launches).select(*DAU_COLUMNS, "seq")


def dau_backfill(stored: DataFrame, launches: DataFrame) -> DataFrame:
    """Rebuild the active-device table: one row per (log_date, mid), stored rows winning.

    Among stored rows of a device-day the smallest ts wins (ties: smallest
    uid, NULL last); a device-day with no stored row takes its first launch
    (smallest ts, then seq). Stored ties beyond uid break on the remaining
    columns in table order, NULL last. One aggregate over the union, keyed on the
    device-day, with a map-side partial step.
    """
    stored_rows = (stored.select(*DAU_COLUMNS)
                   .withColumn("_src", F.lit(0))
                   .withColumn("seq", F.lit(None).cast("bigint")))
    launch_rows = launches_as_rows(launches).withColumn("_src", F.lit(1))
    both = stored_rows.unionByName(launch_rows)
    # Remaining ties among stored rows break on the other columns, NULL last,
    # so the result never depends on partitioning.
    rest = ["uid", "app_id", "area", "os", "channel", "log_type", "version"]
    keys = [k for c in rest for k in (F.col(c).isNull(), F.col(c))]
    order = F.struct(F.col("_src"), F.col("ts"), *keys, F.col("seq"))
    payload = [c for c in DAU_COLUMNS if c not in DEVICE_DAY]
    return (both.groupBy(*DEVICE_DAY)
                .agg(F.min_by(F.struct(*payload), order).alias("r"))
                .select(*[F.col(f"r.{c}").alias(c) if c in payload else F.col(c)
                          for c in DAU_COLUMNS]))


def dau_store_duplicates(stored: DataFrame) -> DataFrame:
    """Device-days stored more than once: copies, distinct ts values and the first ts."""
    return (stored.groupBy(*DEVICE_DAY)
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.count_distinct("ts").alias("distinct_ts"),
                       F.min("ts").alias("first_ts"))
                  .where(F.col("copies") >= 2))


def dau_total(active: DataFrame, date: str) -> DataFrame:
    """(date, dau): rows of the active-device table on the date; 0 when there are none."""
    return (active.where(F.col("log_date") == F.lit(date))
                  .agg(F.count(F.lit(1)).alias("dau"))
                  .select(F.lit(date).alias("date"), "dau"))


def dau_hourly(active: DataFrame, date: str) -> DataFrame:
    """(log_hour, devices): devices by the hour of their first launch on the date."""
    return (active.where(F.col("log_date") == F.lit(date))
                  .groupBy("log_hour").agg(F.count(F.lit(1)).alias("devices")))


def new_devices(active: DataFrame, date: str) -> DataFrame:
    """(date, new_devices): devices whose first active day is the date."""
    return (day_device_counts(active, date)
            .select(F.lit(date).alias("date"), "new_devices"))


def dau_by_channel(active: DataFrame, date: str) -> DataFrame:
    """(channel, version, devices): active devices of the date by channel and app version.

    Values are grouped as stored, case and blanks included; a missing value
    is its own NULL group. Each device counts once, under its first launch.
    """
    return (active.where(F.col("log_date") == F.lit(date))
                  .groupBy("channel", "version").agg(F.count(F.lit(1)).alias("devices")))


def day_device_counts(active: DataFrame, date: str) -> DataFrame:
    """(dau, new_devices) of the date from one pass over the device-days up to it.

    Grouped by device with a map-side partial step: whether the device is
    active on the date, and its first active day. Equal to `dau_total` and
    `new_devices` of the date, which each need their own pass.
    """
    day = F.lit(date)
    per_device = (active.where(F.col("log_date") <= day)
                        .groupBy("mid")
                        .agg(F.bool_or(F.col("log_date") == day).alias("today"),
                             F.min("log_date").alias("first_day")))
    return per_device.agg(
        F.count_if(F.col("today")).alias("dau"),
        F.count_if(F.col("today") & (F.col("first_day") == day)).alias("new_devices"))


RETENTION_DAYS = (1, 7, 30)


def dau_retention(active: DataFrame, after: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Per first-active day: new devices and the share active again `k` days later.

    (log_date, new_devices, active_after_<k>, share_after_<k> for each k).
    A device's first day is the smallest log_date of its rows, found by a
    window over that device's own device-days (one row per day, so even a
    hot device is a small partition), followed by one aggregate per day.
    When day + k lies after the last day the table covers, the count and
    share are NULL rather than zero; that last day is the maximum over the
    per-day rows, one row per calendar day. The first day of the table
    counts every device active on it as new.
    """
    days = active.select("log_date", "mid").distinct()
    first = F.min("log_date").over(Window.partitionBy("mid"))
    lagged = days.select(
        "log_date", first.alias("cohort"),
        F.datediff(F.to_date("log_date"), F.to_date(first)).alias("lag"))
    aggs = [F.count_if(F.col("lag") == 0).alias("new_devices"),
            F.max("log_date").alias("_seen_until")]
    aggs += [F.count_if(F.col("lag") == k).alias(f"_after_{k}") for k in after]
    per_day = lagged.groupBy(F.col("cohort").alias("log_date")).agg(*aggs)
    last_day = F.to_date(F.max("_seen_until").over(Window.partitionBy()))
    cols = [F.col("log_date"), F.col("new_devices")]
    for k in after:
        seen = F.date_add(F.to_date("log_date"), k) <= last_day
        cols += [F.when(seen, F.col(f"_after_{k}")).alias(f"active_after_{k}"),
                 F.when(seen, F.round(F.col(f"_after_{k}") / F.col("new_devices"), 4))
                  .alias(f"share_after_{k}")]
    return per_day.select(*cols)


def dau_approx(launches: DataFrame, lg_buckets: int = 16) -> DataFrame:
    """(log_date, est_devices): HyperLogLog estimate of distinct devices per UTC day.

    Each day keeps one Apache DataSketches HLL sketch of 2^lg_buckets buckets,
    merged map-side, so memory per day stays fixed however many devices
    launch. At the default 2^16 buckets the relative standard error is about
    0.4%, so a 2% error bound holds with about five standard errors to spare;
    days with few devices are counted exactly, as the sketch keeps a plain
    list of hashes until it fills.
    """
    return (launches.where(has_date("ts")).select(utc_date("ts").alias("log_date"), "mid")
                    .groupBy("log_date")
                    .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_buckets))
                          .alias("est_devices")))
