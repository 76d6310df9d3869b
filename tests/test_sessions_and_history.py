"""Hand-worked sessions, item steps, order versions, buyers in alerts and topic lateness."""

from pyspark.sql import functions as F

from shoplens.operators import alerts, ingest, lateness, orders, revenue
from shoplens.operators.sessions import launch_sessions
from shoplens.plans import backfill
from tests import builders as B

DAY = 86_400_000


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_events_belong_to_the_launch_before_them(spark):
    t = B.BASE_MS
    launches = [B.launch_json("m", "a", t), B.launch_json("m", "a", t + 100),
                B.launch_json("m", "a", t + 100, version="2"), B.launch_json("m", None, t),
                B.launch_json("m", "a", t)]
    events = [B.event_json("m", "a", "coupon", t - 1), B.event_json("m", "a", "coupon", t),
              B.event_json("m", "a", "clickItem", t + 5), B.event_json("m", "a", "coupon", t + 9),
              B.event_json("m", None, "addCart", t + 50),
              # The session goes on over two days without another launch.
              B.event_json("m", "a", "coupon", t + DAY), B.event_json("m", "a", "clickItem", t + 2 * DAY),
              B.event_json("m", "a", "coupon", t + 2 * DAY + 1), B.event_json("m", "a", "coupon", t + DAY)]
    found = launch_sessions(B.topic(spark, launches), B.topic(spark, events))
    assert rows(found, "seq", "uid", "events", "claims", "views", "unseen_claims", "last_ts") == [
        (1, "a", 3, 2, 1, 1, t + 9), (2, "a", 0, 0, 0, 0, None),
        (3, "a", 3, 2, 1, 1, t + 2 * DAY + 1), (4, None, 1, 0, 0, 0, t + 50)]


def test_item_steps_count_from_the_first_view(spark):
    t = B.BASE_MS
    steps = [("a", "clickItem", 5), ("a", "addCart", 5), ("a", "coupon", 4), ("b", "coupon", 1),
             ("c", "clickItem", 1), ("c", "coupon", 0), ("c", "coupon", 9), ("d", "addCart", 3),
             (None, "clickItem", 1), ("e", "Coupon", 1)]
    events = ingest.decode_events(B.topic(spark, [
        B.event_json("m", uid, kind, t + ms, item=7) for uid, kind, ms in steps]))
    assert rows(alerts.item_funnel(events), "*") == [("7", 2, 1, 1, 2)]


def test_claims_count_identical_messages_once(spark):
    claim = B.event_json("m", "a", "coupon", B.BASE_MS, item=7)
    other = B.event_json("m", "a", "coupon", B.BASE_MS + 1, item=7)
    msgs = ingest.with_text_key(B.topic(spark, [claim, claim, other]))
    events = ingest.decode_events(msgs, keep=("text_key",))
    assert rows(alerts.coupon_claims_by_item(events), "item_id", "claims", "accounts") == [("7", 2, 1)]


def test_order_versions_end_with_the_next_change(spark):
    def change(seq, kind, pos, **order):
        image = [B.order("1", **order)]
        before, after = (image, []) if kind == "DELETE" else ([], image)
        return B.entry(seq, after, before, event_type=kind, log_pos=pos)

    feed = B.entries(spark, [
        change(1, "INSERT", 10, status="1001"), change(2, "UPDATE", 20, status="1002"),
        change(3, "UPDATE", 30, create_time="2026"), change(4, "DELETE", 40),
        change(5, "INSERT", 50, status="1003"), change(6, "UPDATE", 20, status="1002")])
    found = orders.order_history(feed).select(
        "id", "version", "order_status", "consignee",
        (F.unix_millis("valid_from") - B.BASE_MS).alias("since"),
        (F.unix_millis("valid_to") - B.BASE_MS).alias("until"))
    assert rows(found, "*") == [("1", 1, "1001", "A**", 1, 2), ("1", 2, "1002", "A**", 2, 4),
                                ("1", 3, "1003", "A**", 5, None)]


def test_accounts_in_alerts_with_their_orders(spark):
    raised = spark.createDataFrame([("m", ["a", "b", ""]), ("m", ["a"]), ("n", ["a"])],
                                   "mid string, uids array<string>")
    bought = spark.createDataFrame(
        [("a", "1002", "2.50"), ("a", "1001", "9.00"), ("a", "1002", None), ("", "1002", "1.00")],
        "user_id string, order_status string, total_amount string"
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    found = [tuple(map(str, r)) for r in revenue.alert_orders_report(raised, bought).collect()]
    assert sorted(found) == [("", "1", "1", "0", "0", "None"), ("a", "3", "2", "3", "2", "2.50"),
                             ("b", "1", "1", "0", "0", "None")]


def test_lateness_carries_over_blocks_and_days(spark):
    far = lateness.BLOCK * 5
    timed = spark.createDataFrame(
        [("t", 1, 100_000, "d1"), ("t", 2, 70_000, "d1"), ("t", 3, 99_000, "d1"),
         ("t", far, 40_000, "d2"), ("t", far + 1, 200_000, "d2"), ("u", 9, 5, "d2")],
        "source string, seq long, ts long, day string")
    late = lateness.with_lateness(timed)
    assert rows(late, "seq", "late_ms") == sorted(
        [(1, 0), (2, 30_000), (3, 1_000), (far, 60_000), (far + 1, 0), (9, 0)], key=repr)
    assert rows(lateness.daily_lateness(late), "*") == [
        ("t", "d1", 3, 1, 30_000, 30_000), ("t", "d2", 2, 1, 60_000, 60_000), ("u", "d2", 1, 0, 0, 0)]


def test_lateness_blocks_hold_messages_with_seqs_far_apart(spark, monkeypatch):
    monkeypatch.setattr(lateness, "BLOCK", 100)
    timed = spark.range(1000).select(
        F.lit("t").alias("source"), (F.col("id") * (1 << 40)).alias("seq"),
        (F.col("id") * 10 - F.when(F.col("id") % 7 == 0, 500).otherwise(0)).alias("ts"))
    assert 2 <= lateness.in_blocks(timed).select("block").distinct().count() <= 11
    late = {r.seq >> 40: r.late_ms for r in lateness.with_lateness(timed).collect()}
    ts = [i * 10 - (500 if i % 7 == 0 else 0) for i in range(1000)]
    assert late == {i: max(0, max(ts[:i], default=t) - t) for i, t in enumerate(ts)}


def test_least_lateness_that_covers_99_percent(spark):
    late = spark.range(200).select(F.lit("t").alias("source"), F.lit("d").alias("day"),
                                   (F.col("id") * 1000).alias("late_ms"))
    assert rows(lateness.daily_lateness(late), "messages", "late", "p99_late_ms") == [
        (200, 189, 197_000)]


def test_batch_jobs_write_their_tables(spark, tables_root, tmp_path):
    for job, run in backfill.JOBS.items():
        run(spark, f"{tables_root}/sf0.001", str(tmp_path / job))
        assert not spark.read.parquet(str(tmp_path / job)).isEmpty()
