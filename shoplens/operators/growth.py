"""Active, new, retained and returning devices over weeks, months or any range of days.

Each day keeps one small summary of its devices, a theta sketch. Sketches can be
united, intersected and subtracted, so every question about a range of days is
answered from the summaries alone. New launches only add a summary for their own
day; summaries of the same day are united when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Entries of a sketch, as a power of two. Up to that many devices are counted exactly;
# beyond, the standard error is 0.55% of all devices that take part in a question.
LG_ENTRIES = 15
PERIODS = {"month": "MONTH", "week": "WEEK"}


def daily_summaries(active: DataFrame) -> DataFrame:
    """(log_date, devices): one sketch per day; rows without a valid yyyy-MM-dd day are left out."""
    day = F.try_to_date("log_date", "yyyy-MM-dd")
    return (active.where(day.cast("string") == F.col("log_date")).groupBy("log_date")
                  .agg(F.theta_sketch_agg("mid", LG_ENTRIES).alias("devices")))


def _united(column: str = "devices") -> Column:
    return F.theta_union_agg(column, LG_ENTRIES)


def _size(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def devices_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """(active, new_devices) of the days from `first` to `last`, both included."""
    inside = F.col("log_date") >= F.lit(first)
    sides = summaries.where(F.col("log_date") <= F.lit(last)).agg(
        _united(F.when(inside, F.col("devices"))).alias("active"),
        _united(F.when(~inside, F.col("devices"))).alias("before"))
    return sides.select(_size(F.col("active")).alias("active"),
                        _size(F.theta_difference("active", "before")).alias("new_devices"))


def device_growth(summaries: DataFrame) -> DataFrame:
    """(period, start_date, active, new_devices, retained, returning, lost) per week and month.

    `retained` devices were also active in the period before, `returning` ones only
    in earlier periods; `lost` ones were active in the period before but not in this
    one. Weeks begin on Monday. Only periods with an active device have a row.
    """
    day = F.to_date("log_date")
    starts = F.array(*[F.struct(F.lit(name).alias("period"),
                                F.trunc(day, unit).alias("start")) for name, unit in PERIODS.items()])
    periods = (summaries.select("devices", F.explode(starts).alias("p"))
                        .groupBy("p.period", "p.start").agg(_united().alias("now")))
    in_order = Window.partitionBy("period").orderBy("start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    step = F.when(F.col("period") == "week", F.date_add("start", -7)).otherwise(
        F.add_months("start", -1))
    last = F.when(F.lag("start").over(in_order) == step, F.lag("now").over(in_order))
    rows = periods.select("period", "start", "now", _united("now").over(earlier).alias("before"),
                          last.alias("last"))
    none = F.theta_difference("now", "now")
    rows = rows.select("period", "start", "now", F.coalesce("before", none).alias("before"),
                       F.coalesce("last", none).alias("last"))
    known = F.theta_intersection("now", "before")
    return rows.select(
        "period", F.col("start").cast("string").alias("start_date"),
        _size(F.col("now")).alias("active"),
        _size(F.theta_difference("now", "before")).alias("new_devices"),
        _size(F.theta_intersection("now", "last")).alias("retained"),
        _size(F.theta_difference(known, "last")).alias("returning"),
        _size(F.theta_difference("last", "now")).alias("lost"))
