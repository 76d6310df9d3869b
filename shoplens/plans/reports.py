"""Dashboard reports: labelled day totals, today-versus-yesterday hours, and their JSON.

Reports are typed DataFrames; the JSON renderers fold them into the shapes the
dashboard reads. The two days of a day-over-day report come from one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import previous_day
from shoplens.operators import activity, revenue

DEFAULT_LABELS = {"dau": "Active devices", "new_mid": "New devices",
                  "order_amount": "Order amount"}
TOTAL_ORDER = ["dau", "new_mid", "order_amount"]
VALUE_TYPE = "decimal(28,2)"


def _labels(labels: dict[str, str] | None) -> dict[str, str]:
    merged = dict(DEFAULT_LABELS)
    merged.update(labels or {})
    return merged


def daily_totals(active: DataFrame, orders: DataFrame, date: str,
                 labels: dict[str, str] | None = None) -> DataFrame:
    """(position, id, name, value): active devices, new devices and order amount of the date.

    Both device counts come from one aggregate over the device-days, the
    amount from the day's orders; the three rows are a union of the two.
    """
    names = _labels(labels)
    devices = activity.day_device_counts(active, date).select(
        F.expr("stack(2, 'dau', dau, 'new_mid', new_devices) AS (id, v)"))
    amount = revenue.revenue_total(orders, date).select(
        F.lit("order_amount").alias("id"), F.col("amount").alias("v"))
    rows = (devices.select("id", F.col("v").cast(VALUE_TYPE).alias("v"))
                   .unionByName(amount.select("id", F.col("v").cast(VALUE_TYPE).alias("v"))))
    position = F.array_position(F.array(*[F.lit(m) for m in TOTAL_ORDER]), F.col("id"))
    name = F.element_at(F.create_map(*[x for m in TOTAL_ORDER
                                       for x in (F.lit(m), F.lit(names[m]))]), F.col("id"))
    return rows.select(position.cast("int").alias("position"), "id", name.alias("name"),
                       F.col("v").alias("value"))


def _two_days(table: DataFrame, day_col: str, date: str) -> DataFrame:
    """Rows of the date and the day before, labelled period 'today' or 'yesterday'."""
    before = previous_day(date)
    return (table.where((F.col(day_col) == F.lit(date)) | (F.col(day_col) == before))
                 .withColumn("period", F.when(F.col(day_col) == F.lit(date), F.lit("today"))
                                        .otherwise(F.lit("yesterday"))))


def dau_day_over_day(active: DataFrame, date: str) -> DataFrame:
    """(period, hour, devices) for the date ('today') and the day before ('yesterday')."""
    return (_two_days(active, "log_date", date)
            .groupBy("period", F.col("log_hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("devices")))


def revenue_day_over_day(orders: DataFrame, date: str) -> DataFrame:
    """(period, hour, amount) for the date ('today') and the day before ('yesterday')."""
    return (_two_days(orders.where(F.col("create_hour").isNotNull()), "create_date", date)
            .groupBy("period", F.col("create_hour").alias("hour"))
            .agg(F.sum("total_amount").cast(VALUE_TYPE).alias("amount")))


def totals_json(totals: DataFrame, date: str) -> DataFrame:
    """(date, json): the totals as the dashboard's array of {id, name, value} objects.

    Counts render as strings of digits, the amount as a string with two
    decimals, and a missing amount as the string "null".
    """
    value = F.coalesce(
        F.when(F.col("id") == F.lit("order_amount"), F.col("value").cast("string"))
         .otherwise(F.col("value").cast("bigint").cast("string")),
        F.lit("null"))
    item = F.struct(F.col("position"),
                    F.struct(F.col("id"), F.col("name"), value.alias("value")).alias("obj"))
    return (totals.agg(F.array_sort(F.collect_list(item)).alias("items"))
                  .select(F.lit(date).alias("date"),
                          F.to_json(F.transform("items", lambda x: x["obj"])).alias("json")))


def totals_report_json(active: DataFrame, orders: DataFrame, date: str,
                       labels: dict[str, str] | None = None) -> DataFrame:
    return totals_json(daily_totals(active, orders, date, labels), date)


def _hour_maps(rows: DataFrame, value_col: str) -> DataFrame:
    def period_map(period: str):
        entry = F.when(F.col("period") == F.lit(period), F.struct("hour", value_col))
        return F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(period)
    return rows.agg(period_map("today"), period_map("yesterday"))


def hourly_report_json(active: DataFrame, orders: DataFrame, metric: str, date: str) -> DataFrame:
    """(id, date, json): {"today": {hour: value}, "yesterday": {hour: value}} for one metric.

    `metric` is 'dau' (device counts) or 'order_amount' (amounts with two decimals).
    """
    if metric == "dau":
        rows, value_col = dau_day_over_day(active, date), "devices"
    elif metric == "order_amount":
        rows, value_col = revenue_day_over_day(orders, date), "amount"
    else:
        raise ValueError(f"unknown metric {metric!r}; use 'dau' or 'order_amount'")
    maps = _hour_maps(rows, value_col)
    return maps.select(F.lit(metric).alias("id"), F.lit(date).alias("date"),
                       F.to_json(F.struct("today", "yesterday")).alias("json"))
