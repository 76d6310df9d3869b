"""Device profiles and growth against exact counts over the whole history."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, growth, ingest
from shoplens.plans import catalog, stream_runs
from shoplens.sources.tables import Tables
from shoplens.sources.topics import read_topic
from shoplens.streaming import device_registry
from tests import builders as B

DAY = 86_400_000


def exact_growth(days, period):
    """Rows of device_growth from (start of period, mid) pairs."""
    held = {}
    for start, mid in days:
        held.setdefault(start, set()).add(mid)
    found, before, last, last_start = {}, set(), set(), None
    for start in sorted(held):
        now = held[start]
        gap = last_start is None or (start - last_start).days > (7 if period == "week" else 31)
        last = set() if gap else last
        found[period, str(start)] = (len(now), len(now - before), len(now & last),
                                     len((now & before) - last), len(last - now))
        before, last, last_start = before | now, now, start
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_growth_from_daily_summaries(spark, tables_root, name):
    folder = os.path.join(tables_root, name)
    active = catalog.active_devices(spark, folder)
    expected = {}
    for period in growth.PERIODS:
        days = active.select(F.to_date(F.date_trunc(period, F.to_date("log_date"))), "mid")
        expected |= exact_growth([tuple(r) for r in days.distinct().collect()], period)
    found = {(r[0], r[1]): tuple(r)[2:] for r in catalog.device_growth(spark, folder).collect()}
    assert found == expected and found


def test_many_devices_stay_within_the_error(spark):
    rows = spark.range(400_000).select(
        F.concat(F.lit("m"), "id").alias("mid"),
        F.when(F.col("id") < 250_000, "2026-01-10").otherwise("2026-02-10").alias("log_date"))
    more = rows.where("log_date = '2026-01-10' AND mid LIKE '%7'").withColumn(
        "log_date", F.lit("2026-02-11"))
    days = growth.daily_summaries(rows.union(more))
    [month] = growth.device_growth(days).where("start_date = '2026-02-01'").collect()
    for got, want in zip(month[2:], (175_000, 150_000, 25_000, 0, 225_000)):
        assert abs(got - want) <= 0.02 * 400_000
    # A later summary of the same day joins the first one.
    [r] = growth.devices_between(days.union(days), "2026-02-01", "2026-02-10").collect()
    assert abs(r.active - 150_000) <= 8000 and abs(r.new_devices - 150_000) <= 8000


def test_profiles_equal_those_of_the_whole_history(spark, tables_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(tables_root, name)
        t = Tables(spark, folder)
        launches = activity.dated(ingest.decode_startups(t.startup_msgs))
        rows = launches.select(*device_registry.LAUNCH).union(
            t.dau_store.select(*device_registry.LAUNCH)).collect()
        expected = {}
        for r in rows:
            days, last = expected.setdefault(r.mid, (set(), []))
            days.add(r.log_date)
            last.append(r)
        found = {r.mid: tuple(r)[1:] for r in stream_runs.device_registry(spark, folder).collect()}
        assert found.keys() == expected.keys()
        for mid, (days, seen) in expected.items():
            ts = max(r.ts for r in seen)
            first = [min((getattr(r, c) for r in seen if r.ts == ts),
                         key=lambda v: (v is None, v or "")) for c in ("os", "version")]
            assert found[mid] == (min(days), max(days), len(days), ts, *first)


def test_a_restarted_registry_counts_no_day_twice(spark, tmp_path):
    source, stored, table, cp = (str(tmp_path / n) for n in ("in", "stored", "registry", "cp"))
    B.dau_rows(spark, [("m1", "u", None, None, "ios", None, None, "1", B.BASE_MS - DAY,
                        "2026-03-01", "00")]).write.parquet(stored)
    for seq, ts in enumerate([B.BASE_MS, B.BASE_MS, B.BASE_MS + DAY]):
        B.topic(spark, [B.launch_json("m1", "u", ts)], seq).write.mode("append").parquet(source)
        query = device_registry.start(read_topic(spark, source),
                                      device_registry.stored_launches(spark, stored), table, cp,
                                      "available-now")
        query.awaitTermination()
        assert query.exception() is None
    [profile] = device_registry.read_registry(spark, table).collect()
    assert tuple(profile) == ("m1", "2026-03-01", "2026-03-03", 3, B.BASE_MS + DAY, "android",
                              "1.0.0")


def test_a_registry_of_tables_stored_in_several_files(spark, tmp_path):
    B.dau_rows(spark, [("m1", "u", None, None, "ios", None, None, "1", B.BASE_MS - DAY,
                        "2026-03-01", "00")]).write.parquet(str(tmp_path / "dau_store.parquet"))
    launches = [B.launch_json(mid, "u", B.BASE_MS) for mid in ("m1", "m2")]
    B.topic(spark, launches).repartition(2).write.parquet(str(tmp_path / "startup_msgs.parquet"))
    found = {r.mid: r.active_days for r in
             stream_runs.device_registry(spark, str(tmp_path)).collect()}
    assert found == {"m1": 2, "m2": 1}
