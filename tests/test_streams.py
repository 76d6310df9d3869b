"""Streaming jobs across restarts and replays, the console preview, and the text archive."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import alerts, ingest
from shoplens.plans import stream_runs
from shoplens.schemas import ALERT_COLUMNS
from shoplens.sources.tables import Tables, read_alert_table, read_dau_table, read_order_table
from shoplens.sources.topics import preview_stream, read_topic, trigger_kwargs
from shoplens.sources.upsert import read_rejects
from shoplens.streaming import (alert_stream, dau_stream, log_collection, order_stream,
                                seen_devices)
from tests import builders as B

HOUR = 3_600_000
DAY = 86_400_000


def _deliver(spark, folder, values, start_seq):
    """Append one delivery of messages to a topic folder as a new file."""
    B.topic(spark, values, start_seq).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_dau_stream_survives_restart_and_replay(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "dau")
    _deliver(spark, source, [B.launch_json("m1", "u1", B.BASE_MS + 10 * HOUR),
                             B.launch_json("m2", "u2", B.BASE_MS + 11 * HOUR)], 1)
    _run(dau_stream.start(spark, source, table, str(tmp_path / "cp"), trigger="available-now"))
    # After a restart on the same checkpoint, only the new file is read. m1 was
    # stored by the first batch, so its earlier launch arriving late is skipped.
    _deliver(spark, source, [B.launch_json("m1", "u9", B.BASE_MS + 9 * HOUR),
                             B.launch_json("m3", "u3", B.BASE_MS + DAY + 5),
                             B.launch_json("m3", "u4", B.BASE_MS + DAY + 1)], 10)
    _run(dau_stream.start(spark, source, table, str(tmp_path / "cp"), trigger="available-now"))
    rows = {(r.log_date, r.mid): r.uid for r in read_dau_table(spark, table).collect()}
    assert rows == {("2026-03-02", "m1"): "u1", ("2026-03-02", "m2"): "u2",
                    ("2026-03-03", "m3"): "u4"}
    # A lost checkpoint delivers everything again; the table is the seen set,
    # so nothing is stored twice.
    _run(dau_stream.start(spark, source, table, str(tmp_path / "cp2"),
                          trigger="available-now"))
    assert read_dau_table(spark, table).count() == 3


def test_alert_stream_across_batches_equals_backfill(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "alerts")
    spec = "a@1 b@11 c@21 click@400 a@500 b@510 c@515"
    events = B.burst(spark, spec).collect()
    values = [r.value for r in events]
    _deliver(spark, source, values[:4], 1)
    _deliver(spark, source, values[4:], 5)
    queries = alert_stream.start(spark, source, table, str(tmp_path / "cp"),
                                 trigger="available-now", max_files_per_trigger=1)
    for q in queries:
        _run(q)
    _run(alert_stream.close_windows(spark, source, table, str(tmp_path / "cp")))
    streamed = {(r.alert_id, r.ts, tuple(r.uids), tuple(r.events))
                for r in read_alert_table(spark, table).collect()}
    batch = alerts.alert_backfill(ingest.decode_events(B.burst(spark, spec)))
    expected = {(r.alert_id, r.ts, tuple(r.uids), tuple(r.events)) for r in batch.collect()}
    assert streamed == expected and expected


def test_preview_runs_each_batch(spark, tmp_path):
    source = str(tmp_path / "in")
    _deliver(spark, source, [B.launch_json("m1", "u1", B.BASE_MS)], 1)
    stream = ingest.decode_startups(read_topic(spark, source)).select("mid", "uid", "ts")
    query = (preview_stream(stream, num_rows=5, checkpoint=str(tmp_path / "cp"))
             .trigger(**trigger_kwargs("available-now")).start())
    _run(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1


def test_seen_devices_once_per_day(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "seen")
    _deliver(spark, source, [B.launch_json("m1", "u1", B.BASE_MS + 5),
                             B.launch_json("m1", "u2", B.BASE_MS + 6),
                             B.launch_json("m1", "u1", B.BASE_MS + 2 * DAY)], 1)
    _run(seen_devices.start(spark, source, out, str(tmp_path / "cp"), trigger="available-now"))
    rows = spark.read.schema("mid string, log_date string").parquet(out).collect()
    assert sorted((r.log_date, r.mid) for r in rows) == [("2026-03-02", "m1"),
                                                         ("2026-03-04", "m1")]


def test_dau_job_command_line_with_preview(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "dau")
    _deliver(spark, source, [B.launch_json("m1", "u1", B.BASE_MS),
                             B.launch_json("m2", "u2", B.BASE_MS + 1)], 1)
    spark.streams.resetTerminated()
    dau_stream.main(["--input", source, "--table", table, "--checkpoint", str(tmp_path / "cp"),
                     "--trigger", "available-now", "--preview", "3"])
    for q in spark.streams.active:
        q.awaitTermination()
    assert read_dau_table(spark, table).count() == 2


def test_archive_round_trip_by_day(spark, tables_root, tmp_path):
    posts = Tables(spark, os.path.join(tables_root, "odd")).log_posts
    lines = ingest.archive_lines(posts)
    path = str(tmp_path / "archive")
    log_collection.write_archive(lines, path)
    back = spark.read.schema("value string, log_date string").text(path)
    want = lines.select(F.col("line").alias("value"), "log_date")
    assert back.count() == want.count() > 0
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_order_table_upserts_by_id_across_batches_and_replays(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "orders")
    first = [B.entry(1, [B.order("1", amount="10.00"), B.order("2", amount="5.00")])]
    B.entries(spark, first).coalesce(1).write.mode("append").parquet(source)
    _run(order_stream.start(spark, source, table, str(tmp_path / "cp"),
                            trigger="available-now"))
    # Order 1 is inserted again later with another creation day and amount.
    again = [B.entry(2, [B.order("1", create_time="2026-03-04 08:00:00", amount="12.00")])]
    B.entries(spark, again).coalesce(1).write.mode("append").parquet(source)
    _run(order_stream.start(spark, source, table, str(tmp_path / "cp"),
                            trigger="available-now"))
    want = {("1", "2026-03-04", "12.00"), ("2", "2026-03-02", "5.00")}

    def current():
        return {(r.id, r.create_date, str(r.total_amount))
                for r in read_order_table(spark, table).collect()}

    assert current() == want
    # A lost checkpoint replays both batches; the table still holds one row per id.
    _run(order_stream.start(spark, source, table, str(tmp_path / "cp2"),
                            trigger="available-now"))
    assert current() == want


def test_the_feeds_order_decides_across_batches_and_checkpoints(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "orders")

    def deliver(seq, amount, folder=source):
        rows = [B.entry(seq, [B.order("1", amount=amount)])]
        B.entries(spark, rows).coalesce(1).write.mode("append").parquet(folder)

    def amount():
        return [str(r.total_amount) for r in read_order_table(spark, table).collect()]

    deliver(9, "90.00")
    _run(order_stream.start(spark, source, table, str(tmp_path / "cp"), trigger="available-now"))
    deliver(4, "40.00")
    _run(order_stream.start(spark, source, table, str(tmp_path / "cp"), trigger="available-now"))
    assert amount() == ["90.00"]
    # A new checkpoint numbers its batches from 0 again.
    later = str(tmp_path / "later")
    deliver(12, "120.00", later)
    _run(order_stream.start(spark, later, table, str(tmp_path / "cp2"), trigger="available-now"))
    assert amount() == ["120.00"]


def test_rejects_survive_a_new_checkpoint_and_replays(spark, tmp_path):
    table, rejects = str(tmp_path / "dau"), str(tmp_path / "rejects")
    far = 9223372036854775807  # made up: no calendar day
    for run, (seq, values) in enumerate([(1, ["{broken", B.launch_json("m1", "u", B.BASE_MS)]),
                                         (5, [B.launch_json("m2", "u", far)])]):
        source = str(tmp_path / f"in{run}")
        _deliver(spark, source, values, seq)
        for attempt in range(2):
            _run(dau_stream.start(spark, source, table, str(tmp_path / f"cp{run}{attempt}"),
                                  rejects, trigger="available-now"))
    found = sorted((r.seq, r.reason) for r in read_rejects(spark, rejects).collect())
    assert found == [(1, "malformed"), (5, "no_date")]
    assert [r.mid for r in read_dau_table(spark, table).collect()] == ["m1"]


def test_alert_job_command_line_closes_the_last_windows(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "alerts")
    _deliver(spark, source, [r.value for r in B.burst(spark, "a@1 b@11 c@21").collect()], 1)
    alert_stream.main(["--input", source, "--table", table, "--checkpoint", str(tmp_path / "cp"),
                       "--trigger", "available-now", "--close-windows"])
    # Windows ending at 25 to 300 seconds hold all three claims: the latest of each minute stays.
    found = sorted((r.ts - B.BASE_MS, r.uids) for r in read_alert_table(spark, table).collect())
    assert found == [(sec * 1000, ["a", "b", "c"]) for sec in (55, 115, 175, 235, 295, 300)]


def test_a_click_ends_a_minutes_alert_at_its_last_quiet_window(spark):
    # Every window that ends after 30 seconds holds the click.
    events = ingest.decode_events(B.burst(spark, "a@1 b@2 c@3 click@30"))
    found = alert_stream.minute_alerts(alert_stream.device_minutes(events)).collect()
    assert [(r.ts - B.BASE_MS, r.events) for r in found] == [(30_000, ["coupon"] * 3)]


def test_events_are_dealt_out_before_they_are_copied(spark):
    events = ingest.decode_events(B.burst(spark, "a@1 b@2 c@3").coalesce(1))
    plan = alert_stream.device_minutes(events)._jdf.queryExecution().optimizedPlan().toString()
    copies = plan.index("Expand")
    assert "RepartitionByExpression [mid" in plan[copies:]


def test_device_minutes_keep_accounts_and_items_of_claims_only(spark):
    rows = [(1, "m", "a", "coupon", "1", B.BASE_MS), (2, "m", "a", "coupon", "1", B.BASE_MS),
            (3, "m", None, "coupon", None, B.BASE_MS), (4, "m", "b", "addCart", "2", B.BASE_MS),
            (5, "m", "c", None, "3", B.BASE_MS), (6, "n", "d", None, "4", B.BASE_MS)]
    events = spark.createDataFrame(
        rows, "seq long, mid string, uid string, event_id string, item_id string, ts long")
    minutes = alert_stream.device_minutes(events).collect()
    found = {(r.mid, tuple(sorted((e.seq, e.event_id, e.uid, e.item_id) for e in r.evs)))
             for r in minutes}
    assert len(minutes) == 12
    assert found == {("m", ((1, "coupon", "a", "1"), (2, "coupon", "a", "1"),
                            (3, "coupon", None, None), (4, "addCart", None, None))), ("n", ())}


CLICKS = ["click@0 a@61 b@71 c@81", "a@1 b@2 c@3 click@54.999 click@299.999",
          "click@355 a@56 b@57 c@58", "a@100 b@101 c@102 click@99 click@400",
          "click@5 a@6 b@7 c@8 click@304 a@305 b@306 c@307"]


@pytest.mark.parametrize("spec", CLICKS)
def test_clicks_are_kept_as_times_and_still_veto(spark, spec):
    events = ingest.decode_events(B.burst(spark, spec))
    minutes = alert_stream.device_minutes(events)
    kinds = {e.event_id for r in minutes.collect() for e in r.evs}
    assert kinds == {"coupon"}
    found = {tuple(map(str, r)) for r in
             alert_stream.minute_alerts(minutes).select(*ALERT_COLUMNS).collect()}
    batch = alerts.alert_backfill(events).select(*ALERT_COLUMNS)
    assert found == {tuple(map(str, r)) for r in batch.collect()} != set()


def test_alert_stream_replay_equals_backfill(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    streamed = stream_runs.coupon_alert_stream(spark, folder)
    batch = alerts.alert_backfill(ingest.decode_events(Tables(spark, folder).event_msgs))
    assert streamed.columns == batch.columns and batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
