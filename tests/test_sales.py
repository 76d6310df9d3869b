"""Hand-worked credits of orders to launches, and sales per product."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.time import text_time_ms
from shoplens.operators import sales
from shoplens.plans import backfill
from tests import builders as B

HOUR = 3_600_000


def test_orders_go_to_the_last_launch_before_them(spark):
    t = B.BASE_MS
    launches = spark.createDataFrame(
        [("a", t, "m2", "web"), ("a", t, "m1", None), ("a", t, "m1", "app"), ("a", t, "m1", "app"),
         ("a", t + 5 * HOUR, "m3", "web"), ("", t, "m4", "web"), (None, t, "m5", "web")],
        "uid string, ts long, mid string, channel string")
    orders = spark.createDataFrame(
        [("1", "a", "2026-03-02 00:00:00"), ("2", "a", "2026-03-01 23:59:59"),
         ("3", "a", "2026-03-02 04:10:00"), ("4", "a", "2026-04-01 00:00:00"),
         ("5", "a", "2026-02-30 00:00:00"), ("6", "", "2026-03-02 04:10:00"),
         ("7", None, "2026-03-02 04:10:00"), ("8", "b", "2026-03-02 04:10:00"),
         ("9", "a", "2026-03-02 05:00:00"), ("10", "a", "2026-03-02 05:00")],
        "id string, user_id string, create_time string").select(
            "*", F.lit("2026-03-02").alias("create_date"),
            F.lit(1).cast("decimal(18,2)").alias("total_amount"))
    found = {r.id: (r.mid, r.channel, r.launch_ts)
             for r in sales.attribute_orders(orders, launches).collect()}
    none, first, last = (None,) * 3, ("m1", "app", t), ("m3", "web", t + 5 * HOUR)
    assert found == {"1": first, "2": none, "3": first, "4": last, "5": none, "6": none,
                     "7": none, "8": none, "9": last, "10": none}
    assert sales.attribute_orders(orders, launches.limit(0)).where("mid IS NULL").count() == 10


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_time_text_is_read_as_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([("2026-03-02 00:00:01",), ("2026-03-02 24:00:00",),
                                      ("2026-03-02 00:00:01\n",), (None,)], "t string")
        assert [r[0] for r in rows.select(text_time_ms("t")).collect()] == [
            B.BASE_MS + 1000, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def line_entry(seq, kind, *lines):
    """A change of order lines given as (id, order, product, units, price)."""
    images = [[{"name": n, "value": v, "is_null": False} for n, v in
               zip(["id", *sales.LINE_FIELDS], line)] for line in lines]
    rows = [{"before": i if kind == "DELETE" else [], "after": [] if kind == "DELETE" else i}
            for i in images]
    return (seq, "binlog.0000001", seq * 100, B.at(B.BASE_MS), "shop", "order_detail", "ROWDATA",
            kind, rows)


def test_sales_follow_line_changes_and_order_status(spark):
    insert = line_entry(1, "INSERT", ("1", "A", "x", "2", "1.005"), ("2", "A", "x", "1", "n/a"),
                        ("3", "B", "x", "5", "2"), ("4", "B", "y", "1.5", "3"),
                        ("5", "missing", "x", "9", "9"), ("", "A", "x", "9", "9"),
                        ("6", "A", "", "9", "9"), ("7", "A", "z", "1", "1"))
    feed = B.entries(spark, [insert, (99, *insert[1:]), line_entry(3, "DELETE", ("7", "", "", "", "")),
                             line_entry(2, "UPDATE", ("3", "B", "x", "4", "2"))])
    orders = spark.createDataFrame([("A", "1002"), ("B", None)], "id string, order_status string")
    found = sales.product_sales(sales.order_lines(feed), orders)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("x", 2, 7, 1, 3, Decimal("2.02")), ("y", 1, 0, 0, 0, Decimal("0.00"))]


@pytest.mark.parametrize("job", ["order_attribution", "product_sales"])
def test_jobs_write_a_new_table(spark, tables_root, tmp_path, job):
    path = str(tmp_path / job)
    backfill.JOBS[job](spark, f"{tables_root}/sf0.001", path)
    assert spark.read.parquet(path).count() > 0
    with pytest.raises(Exception, match="(?i)exists"):
        backfill.JOBS[job](spark, f"{tables_root}/sf0.001", path)
