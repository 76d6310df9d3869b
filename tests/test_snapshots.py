"""Days read from snapshots while the tables are written, and restated revenue."""

import datetime
import os

from pyspark.sql import functions as F

from shoplens.operators import orders, revenue
from shoplens.plans import catalog, snapshots
from shoplens.schemas import ORDER_COLUMNS
from shoplens.sources.tables import Tables, read_order_table, write_order_table
from tests import builders as B

DAYS = ["2026-03-02", "2026-03-03", "2026-03-04"]


def add(spark, path, *items):
    """Append one batch of (seq, id, day, amount) orders."""
    made = [B.entry(seq, [B.order(i, create_time=f"{day} 08:00:00", amount=amount)])
            for seq, i, day, amount in items]
    write_order_table(orders.to_order_rows(orders.feed_orders(B.entries(spark, made))), path)


def days_equal_the_table(spark, path):
    full = sorted(map(str, read_order_table(spark, path).collect()))
    parts = [snapshots.read_day(spark, "orders", path, d).select(*ORDER_COLUMNS) for d in DAYS]
    assert sorted(str(r) for p in parts for r in p.collect()) == full
    return parts


def test_days_equal_the_full_table_during_writes(spark, tmp_path):
    path = str(tmp_path / "orders 1")
    add(spark, path, (1, "a", DAYS[0], "1.00"), (2, "b", DAYS[0], "2.00"), (3, "c", DAYS[1], "3"))
    days_equal_the_table(spark, path)
    assert snapshots.take_snapshot(spark, "orders", path) == 1
    days_equal_the_table(spark, path)
    # Order a moves to another day, b gets a new amount, d is new.
    add(spark, path, (4, "a", DAYS[1], "1.50"), (5, "b", DAYS[0], "2.50"), (6, "d", DAYS[2], "4"))
    plan = days_equal_the_table(spark, path)[0]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(create_date" in plan
    assert snapshots.take_snapshot(spark, "orders", path) == 2
    # A batch written again brings back versions older than the snapshot.
    add(spark, path, (1, "a", DAYS[0], "1.00"), (2, "b", DAYS[0], "2.00"))
    days_equal_the_table(spark, path)
    first = snapshots.read_snapshot(spark, "orders", path, 1)
    assert {(r.id, str(r.total_amount)) for r in first.collect()} == {
        ("a", "1.00"), ("b", "2.00"), ("c", "3.00")}


def test_a_day_reads_its_part_of_the_base_and_the_added_files(spark, tmp_path):
    path = str(tmp_path / "orders")
    add(spark, path, *[(i, str(i), DAYS[i % 3], "1") for i in range(1, 31)])
    snapshots.take_snapshot(spark, "orders", path)
    add(spark, path, (40, "4", DAYS[2], "9"))
    read = snapshots.read_day(spark, "orders", path, DAYS[0]).inputFiles()
    base = [f for f in read if snapshots.FOLDER in f]
    assert len(read) - len(base) == 1


def test_restatements_equal_the_tables_at_each_close(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    t = Tables(spark, folder)
    found = {(r.create_date, r.as_of): tuple(r)[2:] for r in
             catalog.revenue_restatements(spark, folder).collect()}
    [(first, last)] = t.change_entries.select(F.to_date(F.min("execute_time")),
                                              F.to_date(F.max("execute_time"))).collect()

    def close(day):
        until = t.change_entries.where(F.col("execute_time") < F.lit(day) + F.expr("INTERVAL 1 DAY"))
        rows = orders.order_table(t.order_store, until).where("create_date IS NOT NULL")
        return {r.create_date: (r.orders, r.amount) for r in rows.groupBy("create_date").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")).collect()}

    expected, day = {}, first
    before = close(first - datetime.timedelta(days=1))
    while day <= last:
        now = close(day)
        for date in before.keys() | now.keys():
            old, new = before.get(date, (0, None)), now.get(date, (0, None))
            if old != new:
                expected[date, str(day)] = (old[0], new[0], old[1], new[1])
        before, day = now, day + datetime.timedelta(days=1)
    assert found == expected and found


def test_an_order_that_moves_changes_both_days(spark):
    schema = ("id string, create_date string, create_hour string, total_amount decimal(18,2), "
              "seq long, row_index int, execute_time timestamp")
    at = [datetime.datetime(2026, 3, d, 12) for d in (2, 3, 4)]
    feed = spark.createDataFrame([], schema).union(spark.sql(
        f"SELECT '1', 'd2', '08', 5.00, 7L, 0, timestamp'{at[1]}' UNION ALL "
        f"SELECT '1', 'd1', '08', 3.00, 6L, 0, timestamp'{at[2]}'"))
    stored = spark.sql("SELECT '1' id, 'd1' create_date, '08' create_hour, "
                       "CAST(2 AS decimal(18,2)) total_amount")
    rows = revenue.revenue_restatements(stored, feed).collect()
    assert sorted(tuple(map(str, r)) for r in rows) == [
        ("d1", "2026-03-03", "1", "0", "2.00", "None"), ("d2", "2026-03-03", "0", "1", "None", "5.00")]
