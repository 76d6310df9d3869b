"""The stored hourly report against reports worked out from the whole history."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, ingest, orders
from shoplens.plans import stream_runs
from shoplens.sources.tables import Tables
from shoplens.sources.topics import read_change_entries, read_topic
from shoplens.streaming import hourly_report
from tests import builders as B

HOUR = 3_600_000


def batch_report(stored_devices, launches, stored_orders, changes):
    """(day, hour) to (devices, orders, amount)."""
    devices = activity.dau_backfill(stored_devices, ingest.decode_startups(launches))
    table = orders.order_table(stored_orders, changes)
    found = {(r[0], r[1]): (r[2], 0, None) for r in
             devices.groupBy("log_date", "log_hour").count().collect()}
    for r in (table.where("create_date IS NOT NULL AND create_hour IS NOT NULL")
                   .groupBy("create_date", "create_hour")
                   .agg(F.count(F.lit(1)), F.sum("total_amount")).collect()):
        found[r[0], r[1]] = (found.get((r[0], r[1]), (0,))[0], r[2], r[3])
    return found


def as_dict(report):
    return {(r.day, r.hour): (r.devices, r.orders, r.amount) for r in report.collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_the_stored_report_equals_the_batch_report(spark, tables_root, name):
    folder = os.path.join(tables_root, name)
    t = Tables(spark, folder)
    expected = batch_report(t.dau_store, t.startup_msgs, t.order_store, t.change_entries)
    assert as_dict(stream_runs.hourly_report_stream(spark, folder)) == expected and expected


def test_later_batches_take_figures_out_again(spark, tmp_path):
    launches, changes, table = (str(tmp_path / n) for n in ("launches", "changes", "report"))
    batches = [
        ([B.launch_json("m1", "u", B.BASE_MS + 5 * HOUR)], [(1, "1", "02 08", "2.00")]),
        # An earlier launch arrives late, a day later than the device's next day.
        ([B.launch_json("m1", "u", B.BASE_MS + 30 * HOUR)], [(2, "2", "02 08", "n/a")]),
        ([B.launch_json("m1", "u", B.BASE_MS + HOUR)], [(3, "1", "03 09", "5.00")]),
        # Redelivered, and an older version than the current one.
        ([B.launch_json("m1", "u", B.BASE_MS + 5 * HOUR)], [(1, "1", "02 08", "2.00")]),
    ]
    for number, (messages, sold) in enumerate(batches):
        B.topic(spark, messages, 10 * number).coalesce(1).write.mode("append").parquet(launches)
        made = [B.entry(seq, [B.order(i, create_time=f"2026-03-{at}:00:00", amount=amount)])
                for seq, i, at, amount in sold]
        B.entries(spark, made).coalesce(1).write.mode("append").parquet(changes)
        shares = hourly_report.feed_shares(read_topic(spark, launches),
                                           read_change_entries(spark, changes))
        query = hourly_report.start(shares, table, str(tmp_path / "cp"), "available-now")
        query.awaitTermination()
        assert query.exception() is None
    # A batch that ran twice left its rows twice.
    copy = spark.read.schema(hourly_report.REPORT).parquet(table).where("batch = 0")
    spark.createDataFrame(copy.collect(), copy.schema).write.mode("append").partitionBy("day").parquet(table)
    found = as_dict(hourly_report.read_report(spark, table))
    assert {k: (*v[:2], str(v[2])) for k, v in found.items()} == {
        ("2026-03-02", "01"): (1, 0, "None"), ("2026-03-03", "06"): (1, 0, "None"),
        ("2026-03-02", "08"): (0, 1, "None"), ("2026-03-03", "09"): (0, 1, "5.00")}


def test_a_report_on_tables_stored_in_several_files(spark, tmp_path):
    launches = [B.launch_json(mid, "u", B.BASE_MS) for mid in ("m1", "m2")]
    sold = [B.entry(i, [B.order(str(i), amount="2.00", create_time="2026-03-02 08:00:00")])
            for i in (1, 2)]
    for name, rows in {"startup_msgs": B.topic(spark, launches), "dau_store": B.dau_rows(spark, []),
                       "change_entries": B.entries(spark, sold),
                       "order_store": B.empty_orders(spark)}.items():
        rows.repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = as_dict(stream_runs.hourly_report_stream(spark, str(tmp_path)))
    assert {k: (*v[:2], str(v[2])) for k, v in found.items()} == {
        ("2026-03-02", "00"): (2, 0, "None"), ("2026-03-02", "08"): (0, 2, "4.00")}


def test_a_batch_that_runs_again_makes_the_same_changes(spark, tmp_path):
    def batch(number, devices, hour):
        rows = [("2026-03-02", f"m{i}", hour * HOUR, f"{hour:02}") for i in range(devices)]
        days = spark.createDataFrame(rows, "log_date string, mid string, ts long, log_hour string")
        changes = hourly_report.take_over(hourly_report.device_shares(days), number,
                                          str(tmp_path / "counting"))
        return {r.hour: r[1] for r in changes.groupBy("hour").agg(F.sum("sign")).collect()}

    # Few devices are looked up one by one among the stored ones, many are joined with them.
    assert batch(0, 1000, 5) == {"05": 1000}
    for _ in range(2):
        assert batch(1, 10, 3) == {"05": -10, "03": 10}
    assert batch(2, 1000, 4) == {"05": -990, "04": 990}
    assert batch(3, 1000, 6) == {}
