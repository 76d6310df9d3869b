"""Named batch queries over a folder of raw inputs.

Each function takes a session and the folder holding the raw tables
(`log_posts`, `startup_msgs`, `event_msgs`, `change_entries`, `dau_store`,
`order_store`, each `<name>.parquet`) and returns a DataFrame; nothing is
collected. Dashboard queries take a `date` (yyyy-MM-dd); without one they
report on the latest day of the stored active-device table, the day the live
writer last reached.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import utc_date
from shoplens.operators import (activity, alerts, growth, ingest, late_alerts, lateness, orders,
                                 revenue, rings, sales, sessions)
from shoplens.plans import log_archive, reports
from shoplens.plans.compaction import compact, read_compacted
from shoplens.schemas import ALERT_COLUMNS, ORDER_COLUMNS
from shoplens.session import run_folder
from shoplens.sources.tables import Tables, scan_day as _scan_day, write_order_table
from shoplens.sources.upsert import append_rows


# ---------------------------------------------------------------- shared inputs

def launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_startups(Tables(spark, tables_dir).startup_msgs)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_events(Tables(spark, tables_dir).event_msgs)


def active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active-device table: stored rows plus the whole launch topic, one row per device-day."""
    t = Tables(spark, tables_dir)
    return activity.dau_backfill(t.dau_store, ingest.decode_startups(t.startup_msgs))


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table: stored orders upserted with the feed's order inserts."""
    t = Tables(spark, tables_dir)
    return orders.order_table(t.order_store, t.change_entries)


def report_orders(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """Rows of the order table created on the report day or the day before.

    The dashboard's order reports look at those two days only, so the rest of
    the stored history is never read or merged.
    """
    t = Tables(spark, tables_dir)
    before = (datetime.date.fromisoformat(day) - datetime.timedelta(days=1)).isoformat()
    return orders.order_table_days(t.order_store, t.change_entries, [day, before])


def feed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.feed_orders(Tables(spark, tables_dir).change_entries)


def report_date(spark: SparkSession, tables_dir: str, date: str | None = None,
                table: str = "dau_store", column: str = "log_date") -> str:
    """The given date, or else the latest day of a stored table.

    Dashboard queries default to the latest log_date of the stored
    active-device table; audits of the order table to its latest create_date.
    """
    if date:
        return date
    stored = getattr(Tables(spark, tables_dir), table)
    row = stored.agg(F.max(column).alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError(f"no {column} in {table} to take a report date from")
    return row["d"]


# ---------------------------------------------------------------- collector

def stamp_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.stamp_logs(Tables(spark, tables_dir).log_posts)


def post_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.post_rejects(Tables(spark, tables_dir).log_posts)


def route_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.route_logs(Tables(spark, tables_dir).log_posts, by="text")


def route_logs_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.route_logs(Tables(spark, tables_dir).log_posts, by="type")


# ---------------------------------------------------------------- topics

def decode_startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return launches(spark, tables_dir)


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events(spark, tables_dir)


def topic_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.topic_rejects(t.startup_msgs, t.event_msgs)


def dedupe_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingest.dedupe_topic_messages(t.startup_msgs, t.event_msgs)


def with_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.with_log_time(launches(spark, tables_dir))


def topic_lateness(spark: SparkSession, tables_dir: str, delay: int = lateness.DELAY_MS
                   ) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lateness.topic_lateness(t.startup_msgs, t.event_msgs, delay)


def launch_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sessions.launch_sessions(t.startup_msgs, t.event_msgs)


# ---------------------------------------------------------------- active devices

def first_startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.first_startups(launches(spark, tables_dir))


def unseen_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity.unseen_devices(ingest.decode_startups(t.startup_msgs), t.dau_store)


def dau_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_devices(spark, tables_dir)


def dau_store_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.dau_store_duplicates(Tables(spark, tables_dir).dau_store)


def dau_approx(spark: SparkSession, tables_dir: str, lg_buckets: int = 16) -> DataFrame:
    return activity.dau_approx(launches(spark, tables_dir), lg_buckets)


def dau_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.dau_retention(active_devices(spark, tables_dir))


def scan_day(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return _scan_day(Tables(spark, tables_dir).dau_store, day, "log_date")


def dau_total(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return activity.dau_total(active_devices(spark, tables_dir), day)


def dau_hourly(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return activity.dau_hourly(active_devices(spark, tables_dir), day)


def dau_by_channel(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return activity.dau_by_channel(active_devices(spark, tables_dir), day)


def new_devices(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return activity.new_devices(active_devices(spark, tables_dir), day)


def device_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth.device_growth(growth.daily_summaries(active_devices(spark, tables_dir)))


def dau_day_over_day(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return reports.dau_day_over_day(active_devices(spark, tables_dir), day)


# ---------------------------------------------------------------- orders

def filter_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = orders.filter_changes(Tables(spark, tables_dir).change_entries)
    return kept.select("seq", F.size("rows").alias("n_rows"))


def change_feed_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.relay_changes(Tables(spark, tables_dir).change_entries)


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.decode_orders(feed_orders(spark, tables_dir))


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_rejects(feed_orders(spark, tables_dir))


def mask_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = orders.to_order_rows(feed_orders(spark, tables_dir))
    return rows.select("seq", "row_index", "consignee")


def mask_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = orders.to_order_rows(feed_orders(spark, tables_dir))
    return rows.select("seq", "row_index", "consignee_tel")


def with_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = orders.to_order_rows(feed_orders(spark, tables_dir))
    return rows.select("seq", "row_index", "create_date", "create_hour")


def order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_rows(spark, tables_dir)


def order_cdc_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.merge_changes(t.order_store, t.change_entries)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_history(Tables(spark, tables_dir).change_entries)


def order_status_by_hour(spark: SparkSession, tables_dir: str, date: str | None = None
                         ) -> DataFrame:
    """Current orders of the report day by creation hour and status, after every change."""
    day = report_date(spark, tables_dir, date)
    t = Tables(spark, tables_dir)
    return orders.status_by_hour(orders.merged_days(t.order_store, t.change_entries, [day]), day)


def scan_order_day(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date, "order_store", "create_date")
    return _scan_day(Tables(spark, tables_dir).order_store, day, "create_date")


def revenue_total(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return revenue.revenue_total(report_orders(spark, tables_dir, day), day)


def revenue_hourly(spark: SparkSession, tables_dir: str, date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return revenue.revenue_hourly(report_orders(spark, tables_dir, day), day)


def revenue_by_province(spark: SparkSession, tables_dir: str, date: str | None = None
                        ) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return revenue.revenue_by_province(report_orders(spark, tables_dir, day), day)


def revenue_day_over_day(spark: SparkSession, tables_dir: str,
                         date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return reports.revenue_day_over_day(report_orders(spark, tables_dir, day), day)


# ---------------------------------------------------------------- dashboard

def daily_totals(spark: SparkSession, tables_dir: str, date: str | None = None,
                 labels: dict[str, str] | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return reports.daily_totals(active_devices(spark, tables_dir),
                                report_orders(spark, tables_dir, day), day, labels)


def totals_report_json(spark: SparkSession, tables_dir: str, date: str | None = None,
                       labels: dict[str, str] | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return reports.totals_report_json(active_devices(spark, tables_dir),
                                      report_orders(spark, tables_dir, day), day, labels)


def hourly_report_json(spark: SparkSession, tables_dir: str, metric: str = "dau",
                       date: str | None = None) -> DataFrame:
    day = report_date(spark, tables_dir, date)
    return reports.hourly_report_json(active_devices(spark, tables_dir),
                                      report_orders(spark, tables_dir, day), metric, day)


# ---------------------------------------------------------------- alerts

def sliding_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.sliding_events(events(spark, tables_dir))


def device_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.device_activity(events(spark, tables_dir))


def flag_coupon_abuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.flag_coupon_abuse(events(spark, tables_dir))


def throttle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_backfill(events(spark, tables_dir)).select(
        "alert_id", "mid", "ts", "uids", "item_ids", "events")


def alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_backfill(events(spark, tables_dir))


def account_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rings.account_rings(events(spark, tables_dir))


def alert_rings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rings.alert_rings_report(events(spark, tables_dir))


def coupon_claims_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = ingest.with_text_key(Tables(spark, tables_dir).event_msgs)
    return alerts.coupon_claims_by_item(ingest.decode_events(msgs, keep=("text_key",)))


def item_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.item_funnel(events(spark, tables_dir))


def alert_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_alerts.alert_repair(events(spark, tables_dir))


def alert_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.alert_items_report(alerts.alert_backfill(events(spark, tables_dir)))


def alert_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.alert_orders_report(alerts.alert_backfill(events(spark, tables_dir)),
                                       order_cdc_merge(spark, tables_dir))


def daily_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue.daily_conversion(activity.dated(launches(spark, tables_dir)), t.dau_store,
                                    orders.order_table(t.order_store, t.change_entries))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    feed = orders.feed_orders(t.change_entries, keep=("execute_time",))
    inserts = orders.to_order_rows(feed, keep=("seq", "row_index", "execute_time"))
    return revenue.revenue_restatements(t.order_store, inserts)


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the device and channel of its account's last launch before it."""
    t, columns = Tables(spark, tables_dir), ["uid", "ts", "mid", "channel"]
    bought = orders.order_table(t.order_store, t.change_entries, columns=[
        "id", "user_id", "create_date", "create_time", "total_amount"])
    launched = launches(spark, tables_dir).select(*columns)
    return sales.attribute_orders(bought, launched.unionByName(t.dau_store.select(*columns)))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and paid amount per product, by each order's current status."""
    t = Tables(spark, tables_dir)
    current = orders.merge_changes(t.order_store, t.change_entries,
                                   columns=["id", "order_status"])
    return sales.product_sales(sales.order_lines(t.change_entries), current)


# ---------------------------------------------------------------- storage

def compact_order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table with every version of the stored orders and the feed, compacted."""
    t, run = Tables(spark, tables_dir), run_folder(spark, "compact_order_table")
    write_order_table(t.order_store, f"{run}/orders")
    write_order_table(orders.to_order_rows(orders.feed_orders(t.change_entries)), f"{run}/orders")
    compact(spark, "orders", f"{run}/orders", f"{run}/compacted")
    return read_compacted(spark, "orders", f"{run}/compacted").select(*ORDER_COLUMNS)


def compact_alert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert table with every alerting window written to it, compacted."""
    run = run_folder(spark, "compact_alert_table")
    rows = alerts.flag_coupon_abuse(events(spark, tables_dir))
    append_rows(rows.select(*ALERT_COLUMNS).withColumn("alert_date", utc_date("ts")),
                f"{run}/alerts", "alert_date")
    compact(spark, "alerts", f"{run}/alerts", f"{run}/compacted")
    return read_compacted(spark, "alerts", f"{run}/compacted")


def log_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member that apps send, listed from an archive of the stamped logs."""
    path = f"{run_folder(spark, 'log_members')}/archive"
    log_archive.write_archive(ingest.archive_lines(Tables(spark, tables_dir).log_posts), path)
    return log_archive.log_members(log_archive.read_archive(spark, path))
