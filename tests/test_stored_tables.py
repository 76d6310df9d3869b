"""Compacted tables, the order topic, and the reports that join stored tables."""

import os

from pyspark.sql import functions as F

from shoplens.operators import alerts, orders, revenue
from shoplens.plans import catalog, stream_runs
from shoplens.plans.compaction import compact, read_compacted
from shoplens.sources.tables import Tables, read_order_table, scan_day, write_order_table
from tests import builders as B


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_compacted_orders_equal_the_table_and_take_later_rows(spark, tmp_path):
    table, new = str(tmp_path / "orders"), str(tmp_path / "new")

    def add(path, seq, **order):
        entry = B.entries(spark, [B.entry(seq, [B.order("1", **order)])])
        write_order_table(orders.to_order_rows(orders.feed_orders(entry)), path)

    add(table, 5, create_time="2026-03-04 08:00:00", amount="5.00")
    add(table, 2, amount="2.00")
    compact(spark, "orders", table, new)
    day = scan_day(read_compacted(spark, "orders", new), "2026-03-04", "create_date")
    assert [(r.id, str(r.total_amount)) for r in day.collect()] == [("1", "5.00")]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(create_date" in plan
    assert scan_day(read_compacted(spark, "orders", new), "2026-03-02", "create_date").isEmpty()
    add(new, 7, amount="7.00")
    assert [str(r.total_amount) for r in read_order_table(spark, new).collect()] == ["7.00"]


def test_topic_compaction_and_feed_give_one_order_table(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    t = Tables(spark, folder)
    expected = orders.order_table(t.order_store, t.change_entries)
    assert same(expected, stream_runs.order_topic_stream(spark, folder))
    assert same(expected, catalog.compact_order_table(spark, folder))


def test_compacted_alerts_equal_the_backfill(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    compacted = catalog.compact_alert_table(spark, folder)
    assert same(catalog.alert_backfill(spark, folder), compacted.drop("alert_date"))


def test_items_of_alerts(spark):
    rows = spark.createDataFrame(
        [("a", 1, ["x", "y"]), ("a", 5, ["x"]), ("b", 3, ["x"]), ("c", 9, [])],
        "mid string, ts long, item_ids array<string>")
    found = {tuple(r) for r in alerts.alert_items_report(rows).collect()}
    assert found == {("x", "a", 2, 1, 5, 3, 2), ("x", "b", 1, 3, 3, 3, 2), ("y", "a", 1, 1, 1, 1, 1)}


def test_daily_conversion_by_hand(spark):
    days = "log_date string, uid string"
    launches = spark.createDataFrame([("d1", "u1"), ("d1", "u1"), ("d1", None)], days)
    stored = spark.createDataFrame([("d1", "u2"), ("d3", "u1")], days)
    sold = spark.createDataFrame(
        [("d1", "u1", "2.50"), ("d1", "u9", None), ("d2", None, "1.00"), (None, "u1", "9.00")],
        "create_date string, user_id string, total_amount string"
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    found = {r.day: tuple(map(str, r[1:])) for r in
             revenue.daily_conversion(launches, stored, sold).collect()}
    assert found == {"d1": ("2", "2", "1", "0.5", "2", "2.50"),
                     "d2": ("0", "0", "0", "None", "1", "1.00"),
                     "d3": ("1", "0", "0", "0.0", "0", "None")}
