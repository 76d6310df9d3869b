"""Physical plans and invariants of the named queries on the smallest tables."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, ingest, orders, rings
from shoplens.plans import catalog
from shoplens.sources.tables import Tables, read_dau_table, read_raw, scan_day, write_dau_table
from tests import builders as B

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


PLANNED = ["stamp_logs", "post_rejects", "route_logs", "decode_startups", "decode_events",
           "topic_rejects", "dedupe_topic_messages", "first_startups", "unseen_devices",
           "dau_backfill", "dau_store_duplicates", "dau_approx", "new_devices",
           "dau_day_over_day", "decode_orders", "order_cdc_merge", "revenue_day_over_day",
           "daily_totals", "totals_report_json", "hourly_report_json", "device_activity",
           "alert_backfill"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plans(spark, small, name):
    text = plan_text(getattr(catalog, name)(spark, small))
    assert not [n for n in PYTHON_NODES if n in text]


def test_day_scan_prunes_partitions(spark, small, tmp_path):
    table = str(tmp_path / "dau")
    write_dau_table(read_raw(spark, small, "dau_store"), table, mode="overwrite")
    day = scan_day(read_dau_table(spark, table), "2026-03-03")
    text = plan_text(day)
    assert "PartitionFilters: [isnotnull(log_date" in text
    assert "(log_date#" in text and "= 2026-03-03)]" in text
    stored = read_raw(spark, small, "dau_store").where(F.col("log_date") == "2026-03-03")
    assert day.count() == stored.count() > 0


def test_topic_scans_read_only_needed_columns(spark, small):
    text = plan_text(catalog.unseen_devices(spark, small))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    fields = [set(s.split("struct<", 1)[1].rstrip(">").split(",")) for s in schemas]
    assert {"mid:string", "log_date:string"} in fields
    assert {"seq:bigint", "value:string"} in fields
    assert len(fields) == 2


def test_report_invariants(spark, small):
    total = catalog.dau_total(spark, small).first().dau
    hourly = catalog.dau_hourly(spark, small).agg(F.sum("devices")).first()[0]
    assert total == hourly > 0
    amount = catalog.revenue_total(spark, small).first().amount
    hours = catalog.revenue_hourly(spark, small).agg(F.sum("amount")).first()[0]
    assert amount == hours
    active = catalog.dau_backfill(spark, small)
    assert active.count() == active.select("log_date", "mid").distinct().count()
    today = catalog.dau_day_over_day(spark, small).where(F.col("period") == "today")
    assert today.agg(F.sum("devices")).first()[0] == total


def test_partitioning_does_not_change_results(spark, small):
    msgs = read_raw(spark, small, "startup_msgs")
    one = activity.first_startups(ingest.decode_startups(msgs.coalesce(1)))
    many = activity.first_startups(ingest.decode_startups(msgs.repartition(13, "value")))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


# ---------------------------------------------------------------- account rings

def _claims(spark, pairs):
    values = [B.event_json(mid, uid, kind, B.BASE_MS + i) for i, (uid, mid, kind) in
              enumerate(pairs)]
    return ingest.decode_events(B.topic(spark, values))


def test_rings_follow_long_chains(spark):
    # A chain u00 - d0 - u01 - d1 - ... - u24, listed from its far end, and a
    # separate pair; a ring is found however many hops it spans.
    chain = [(f"u{i:02d}", f"d{i}", "coupon") for i in range(24)]
    chain += [(f"u{i + 1:02d}", f"d{i}", "coupon") for i in range(24)]
    other = [("x1", "dx", "coupon"), ("x2", "dx", "coupon"), ("x2", "dx", "coupon")]
    rows = {r.uid: r for r in rings.account_rings(_claims(spark, chain[::-1] + other))
            .collect()}
    assert len(rows) == 27
    assert {rows[f"u{i:02d}"].ring_id for i in range(25)} == {"u00"}
    assert rows["u24"].ring_accounts == 25 and rows["u24"].ring_devices == 24
    assert (rows["x2"].ring_id, rows["x2"].ring_accounts, rows["x2"].ring_devices) == \
        ("x1", 2, 1)


def test_rings_take_coupon_claims_with_accounts_only(spark):
    pairs = [("a", "d1", "coupon"), ("b", "d1", "clickItem"), ("c", "d1", "Coupon"),
             (None, "d1", "coupon"), ("e", "d2", "coupon")]
    rows = {r.uid: (r.ring_id, r.ring_accounts, r.ring_devices)
            for r in rings.account_rings(_claims(spark, pairs)).collect()}
    assert rows == {"a": ("a", 1, 1), "e": ("e", 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_days_equal_the_whole_order_table(spark, tables_root, folder):
    t = Tables(spark, os.path.join(tables_root, folder))
    whole = orders.order_table(t.order_store, t.change_entries)
    days = [r[0] for r in whole.select("create_date").distinct().collect() if r[0]]
    part = orders.order_table_days(t.order_store, t.change_entries, days)
    want = whole.where(F.col("create_date").isin(days))
    assert part.count() == want.count() > 0
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_approximate_devices_within_bound(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    exact = (activity.first_startups(catalog.launches(spark, path))
             .groupBy("log_date").agg(F.count(F.lit(1)).alias("n")))
    rows = catalog.dau_approx(spark, path).join(exact, "log_date", "full").collect()
    assert rows
    for r in rows:
        assert abs(r.est_devices - r.n) <= max(0.02 * r.n, 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_days_equal_the_whole_merge(spark, tables_root, folder):
    t = Tables(spark, os.path.join(tables_root, folder))
    whole = orders.merge_changes(t.order_store, t.change_entries)
    days = [r[0] for r in whole.select("create_date").distinct().collect() if r[0]]
    part = orders.merged_days(t.order_store, t.change_entries, days)
    want = whole.where(F.col("create_date").isin(days))
    assert part.count() == want.count() > 0
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0
