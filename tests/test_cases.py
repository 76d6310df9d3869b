"""Hand-worked cases for the rules the jobs implement."""

import json

import pytest
from pyspark.sql import functions as F

from shoplens.functions.amounts import parse_amount
from shoplens.functions.masking import mask_name, mask_phone
from shoplens.functions.time import previous_day
from shoplens.operators import activity, alerts, ingest, orders, revenue
from shoplens.plans import reports
from tests import builders as B

# ---------------------------------------------------------------- alerts

ALERT_CASES = [
    # (events, alerting windows, stored alert times in seconds after BASE_MS)
    ("a@1 b@11 c@21", 56, [55, 115, 175, 235, 295, 300]),
    ("a@1 b@11 click@15 c@21", 0, []),
    ("a@1 b@11 c@21 click@100", 16, [55, 100]),
    ("click@0 a@61 b@71 c@81", 12, [355, 360]),
    ("a@1 a@11 b@21", 0, []),
    ("a@0 b@150 c@300", 0, []),
    ("a@290 b@299 c@301", 58, [355, 415, 475, 535, 590]),
    ("a@1 b@11 null@21", 0, []),
]


@pytest.mark.parametrize("spec,windows,stored", ALERT_CASES)
def test_alert_cases(spark, spec, windows, stored):
    events = ingest.decode_events(B.burst(spark, spec))
    assert alerts.flag_coupon_abuse(events).count() == windows
    got = sorted(r.ts for r in alerts.alert_backfill(events).collect())
    assert got == [B.BASE_MS + s * 1000 for s in stored]


def test_alert_rows_hold_sorted_sets_and_ordered_events(spark):
    values = [B.event_json("mid_9", "c", "coupon", B.BASE_MS + 3000, item=30),
              B.event_json("mid_9", "a", "coupon", B.BASE_MS + 1000, item="7"),
              B.event_json("mid_9", "b", "addCart", B.BASE_MS + 2000, item=5),
              B.event_json("mid_9", "b", "coupon", B.BASE_MS + 2000, item=7),
              B.event_json("mid_9", "d", "Coupon", B.BASE_MS + 2500, item=99)]
    events = ingest.decode_events(B.topic(spark, values))
    rows = alerts.alert_backfill(events).collect()
    first = min(rows, key=lambda r: r.ts)
    assert first.uids == ["a", "b", "c"]
    assert first.item_ids == ["30", "7"]
    assert first.events == ["coupon", "addCart", "coupon", "Coupon", "coupon"]
    assert first.alert_id == f"mid_9_{first.ts // 60000}"


def test_bucketed_activity_equals_per_event_expansion(spark):
    spec = "a@1 b@4.9 c@5 click@17 d@299.999 e@300 f@301 a@610"
    events = ingest.decode_events(B.burst(spark, spec))
    fast = alerts.device_activity(events)
    pairs = alerts.sliding_events(events).join(events, ["seq", "mid"])
    slow = (pairs.groupBy("mid", "window_end")
                 .agg(F.array_sort(F.collect_set(F.when(F.col("event_id") == "coupon",
                                                        F.col("uid")))).alias("uids"),
                      F.count(F.lit(1)).alias("n")))
    got = {(r.window_end, tuple(r.uids), len(r.events)) for r in fast.collect()}
    want = {(r.window_end, tuple(r.uids), r.n) for r in slow.collect()}
    assert got == want


def test_event_lists_are_shuffled_once(spark):
    events = ingest.decode_events(B.burst(spark, "a@1 b@2 c@3"))
    for rows in (alerts.device_activity(events), alerts.flag_coupon_abuse(events)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_activity_across_an_hour_keeps_repeats_and_leaves_out_nulls(spark):
    hour = B.BASE_MS + 3_600_000
    rows = [(1, "m", "b", "coupon", "9", hour - 1000), (1, "m", "b", "coupon", "9", hour - 1000),
            (2, "m", None, "coupon", None, hour - 500), (3, "m", "x", None, "8", hour - 400),
            (4, "m", "y", "addCart", "7", hour), (5, "m", "a", "coupon", "10", hour + 1000)]
    events = spark.createDataFrame(
        rows, "seq long, mid string, uid string, event_id string, item_id string, ts long")
    found = [(r.uids, r.item_ids, r.events, r.clicked)
             for r in alerts.device_activity(events).orderBy("window_end").collect()]
    before, after = ["coupon"] * 3, ["addCart", "coupon"]
    assert found == [(["b"], ["9"], before, False),
                     *[(["a", "b"], ["10", "9"], before + after, False)] * 59,
                     (["a"], ["10"], after, False)]


EDGE_SPECS = [
    "a@3590 b@3600 c@3605",
    "a@3310 b@3320 click@3599 c@3890",
    "a@3300 b@3500 c@3899.999 d@3900",
    "click@3601 a@3400 b@3500 c@3550 a@7199 b@7201 c@7202",
    "a@10 a@20 a@30 a@40 b@3595 c@3600",
]


@pytest.mark.parametrize("spec", EDGE_SPECS)
def test_burst_filter_matches_per_event_windows_across_hours(spark, spec):
    # Bursts straddling the hour edge at 3600 s, where bucket summaries are
    # copied into the neighbouring hour for the nearby-account count.
    events = ingest.decode_events(B.burst(spark, spec))
    coupon = F.col("event_id") == "coupon"
    pairs = alerts.sliding_events(events).join(events, ["seq", "mid"])
    slow = (pairs.groupBy("mid", "window_end")
                 .agg(F.array_sort(F.collect_set(F.when(coupon, F.col("uid")))).alias("uids"),
                      F.bool_or(F.col("event_id") == "clickItem").alias("clicked"))
                 .where((F.size("uids") >= 3) & ~F.col("clicked")))
    want = {(int(r.window_end.timestamp() * 1000), tuple(r.uids)) for r in slow.collect()}
    got = {(r.ts, tuple(r.uids)) for r in alerts.flag_coupon_abuse(events).collect()}
    assert got == want


def test_sliding_events_law(spark):
    events = ingest.decode_events(B.burst(spark, "a@0 b@4.999 c@7"))
    rows = alerts.sliding_events(events).collect()
    assert len(rows) == 180
    for r in rows:
        assert (r.window_end - r.window_start).total_seconds() == 300


# ---------------------------------------------------------------- launches

def test_first_launch_of_the_day_wins(spark):
    values = [B.launch_json("m1", "u1", B.BASE_MS + 10 * 3600_000),
              B.launch_json("m1", "u2", B.BASE_MS + 9 * 3600_000)]
    rows = activity.first_startups(ingest.decode_startups(B.topic(spark, values))).collect()
    assert [(r.log_hour, r.uid) for r in rows] == [("09", "u2")]


def test_midnight_splits_days(spark):
    midnight = B.BASE_MS + 86_400_000
    values = [B.launch_json("m1", "u1", midnight - 1), B.launch_json("m1", "u1", midnight)]
    rows = activity.first_startups(ingest.decode_startups(B.topic(spark, values))).collect()
    assert sorted((r.log_date, r.log_hour) for r in rows) == [("2026-03-02", "23"),
                                                              ("2026-03-03", "00")]


def test_tie_goes_to_lowest_seq(spark):
    values = [B.launch_json("m1", "first", B.BASE_MS), B.launch_json("m1", "second", B.BASE_MS)]
    rows = activity.first_startups(ingest.decode_startups(B.topic(spark, values))).collect()
    assert [r.uid for r in rows] == ["first"]


def test_shared_device_counts_once_and_stored_rows_win(spark):
    values = [B.launch_json("m1", "u1", B.BASE_MS + 1000),
              B.launch_json("m1", "u2", B.BASE_MS + 2000),
              B.launch_json("m2", "u1", B.BASE_MS + 500)]
    stored = B.dau_rows(spark, [("m2", "old", "shop_app", "a", "ios", "c", "startup", None,
                                 B.BASE_MS + 900, "2026-03-02", "00")])
    active = activity.dau_backfill(stored, ingest.decode_startups(B.topic(spark, values)))
    rows = {r.mid: r for r in active.collect()}
    assert rows["m2"].uid == "old"
    assert rows["m1"].uid == "u1"
    assert activity.dau_total(active, "2026-03-02").first().dau == 2
    assert activity.dau_total(active, "2026-03-09").first().dau == 0
    assert activity.new_devices(active, "2026-03-02").first().new_devices == 2


def test_unseen_devices_drop_stored_device_days(spark):
    values = [B.launch_json("m1", "u1", B.BASE_MS), B.launch_json("M1", "u1", B.BASE_MS)]
    stored = B.dau_rows(spark, [("m1", "u", None, None, None, None, None, None,
                                 B.BASE_MS + 5, "2026-03-02", "00")])
    rows = activity.unseen_devices(ingest.decode_startups(B.topic(spark, values)), stored)
    assert [r.mid for r in rows.collect()] == ["M1"]


# ---------------------------------------------------------------- collector and topics

def test_stamp_replaces_client_time_and_keeps_fields(spark):
    # A made-up client log with a wrong clock and an unknown nested object.
    body = json.dumps({"logType": "event", "mid": "m1", "ts": 5, "p": 1.5,
                       "ext": {"ts": 7, "note": "新款 été"}}, ensure_ascii=False)
    out = ingest.stamp_logs(B.posts(spark, [body])).first()
    value = json.loads(out.value)
    assert value["ts"] == B.BASE_MS
    assert value["ext"] == {"ts": 7, "note": "新款 été"}
    assert value["p"] == 1.5
    again = ingest.stamp_logs(B.posts(spark, [out.value])).first()
    assert json.loads(again.value) == value


def test_routing_by_text_and_by_type(spark):
    body = B.launch_json("m1", "u1", 1, channel="event_promo")
    p = B.posts(spark, [body, B.event_json("m1", "u1", "coupon", 1), '{"logType": "Event"}'])
    by_text = {r.post_id: r.topic for r in ingest.route_logs(p, "text").collect()}
    by_type = {r.post_id: r.topic for r in ingest.route_logs(p, "type").collect()}
    assert by_text == {1: "app_event", 2: "app_event", 3: "app_startup"}
    assert by_type == {1: "app_startup", 2: "app_event", 3: "app_startup"}


def test_rejects_with_reasons(spark):
    p = B.posts(spark, ["{bad", "", "  ", "[1, 2]", '{"ok": true}'])
    got = {r.post_id: r.reason for r in ingest.post_rejects(p).collect()}
    assert got == {1: "malformed", 2: "empty", 3: "empty", 4: "malformed"}
    msgs = B.topic(spark, ["{bad", '{"ts": 1}', '{"mid": 5, "ts": 1}', '{"mid": "m"}',
                           '{"mid": "m", "ts": 1.5}', '{"mid": "m", "ts": 3}'])
    got = {r.seq: r.reason for r in ingest.message_rejects(msgs, "t").collect()}
    assert got == {1: "malformed", 2: "no_mid", 3: "no_mid", 4: "no_ts", 5: "no_ts"}
    assert [r.seq for r in ingest.decode_startups(msgs).collect()] == [6]


def test_numbers_decode_as_text(spark):
    msgs = B.topic(spark, [B.event_json("m", "u", "coupon", 9, item=17),
                           B.event_json("m", "u", "coupon", 9, item="17")])
    assert [r.item_id for r in ingest.decode_events(msgs).collect()] == ["17", "17"]


def test_dedupe_groups_identical_text(spark):
    msgs = B.topic(spark, ["x", "x", "X", "x "])
    got = sorted((r.seq, r.copies) for r in ingest.dedupe_messages(msgs, "t").collect())
    assert got == [(1, 2), (3, 1), (4, 1)]


# ---------------------------------------------------------------- orders

def test_masks_and_amounts(spark):
    df = spark.createDataFrame(
        [("Alex", "10012345678", "12.50"), ("李明", "1001234567899", ""),
         ("", "100", "n/a"), (" Bo", None, "12.5"), (None, "", "1.005")],
        "name string, tel string, amount string")
    rows = df.select(mask_name("name").alias("n"), mask_phone("tel").alias("t"),
                     parse_amount("amount").cast("string").alias("a")).collect()
    assert [tuple(r) for r in rows] == [
        ("A**", "100****5678", "12.50"), ("李**", "100****5678", None),
        (None, None, None), (" **", None, "12.50"), (None, None, "1.01")]


def test_filter_changes_keeps_only_order_inserts(spark):
    items = [B.entry(1, [B.order("1")]), B.entry(2, [B.order("2")], event_type="UPDATE"),
             B.entry(3, [], [B.order("1")], event_type="DELETE"),
             B.entry(4, [B.order("3")], table="order_detail"),
             B.entry(5, [B.order("4")], schema="shop_staging"),
             B.entry(6, entry_type="TRANSACTIONEND"), B.entry(7, [])]
    kept = orders.filter_changes(B.entries(spark, items))
    assert [r.seq for r in kept.collect()] == [1]


def test_redelivery_and_cancellation_leave_revenue(spark):
    first = B.entry(1, [B.order("1", amount="10.00"), B.order("2", amount="2.5")])
    items = [first, (9,) + first[1:],
             B.entry(3, [B.order("1", status="1003")], event_type="UPDATE")]
    table = orders.order_table(B.empty_orders(spark), B.entries(spark, items))
    assert table.count() == 2
    total = revenue.revenue_total(table, "2026-03-02").first().amount
    assert str(total) == "12.50"


def test_rejected_orders_carry_no_personal_fields(spark):
    items = [B.entry(1, [B.order(""), B.order("5", create_time="2026-03-02"), B.order("6")])]
    feed = orders.feed_orders(B.entries(spark, items))
    rej = orders.order_rejects(feed)
    assert rej.columns == ["seq", "row_index", "id", "reason"]
    assert sorted((r.row_index, r.id, r.reason) for r in rej.collect()) == [
        (0, None, "no_id"), (1, "5", "bad_create_time")]
    assert [r.id for r in orders.decode_orders(feed).collect()] == ["6"]


def test_merge_applies_updates_and_deletes(spark):
    items = [B.entry(1, [B.order("1"), B.order("2")]),
             B.entry(2, [B.order("1", status="1002")], [B.order("1")], event_type="UPDATE"),
             B.entry(3, [], [B.order("2")], event_type="DELETE"),
             B.entry(4, [B.order("3", create_time="bad")])]
    merged = orders.merge_changes(B.empty_orders(spark), B.entries(spark, items))
    assert [(r.id, r.order_status) for r in merged.collect()] == [("1", "1002")]


# ---------------------------------------------------------------- reports

def test_empty_day_reports(spark):
    active = B.dau_rows(spark, [])
    none = B.empty_orders(spark)
    totals = reports.daily_totals(active, none, "2026-03-02").orderBy("position").collect()
    assert [(r.id, r.value) for r in totals] == [("dau", 0), ("new_mid", 0),
                                                  ("order_amount", None)]
    out = reports.totals_report_json(active, none, "2026-03-02").first()
    assert [o["value"] for o in json.loads(out.json)] == ["0", "0", "null"]
    hourly = reports.hourly_report_json(active, none, "dau", "2026-03-02").first()
    assert json.loads(hourly.json) == {"today": {}, "yesterday": {}}
    with pytest.raises(ValueError):
        reports.hourly_report_json(active, none, "clicks", "2026-03-02")


def test_leap_day(spark):
    row = spark.range(1).select(previous_day("2024-03-01").alias("d"),
                                previous_day("2026-03-01").alias("e")).first()
    assert (row.d, row.e) == ("2024-02-29", "2026-02-28")


def test_hourly_json_shapes(spark):
    items = [B.entry(1, [B.order("1", amount="10.5", create_time="2026-03-02 09:00:00"),
                         B.order("2", amount="n/a", create_time="2026-03-01 23:00:00")])]
    table = orders.order_table(B.empty_orders(spark), B.entries(spark, items))
    out = reports.hourly_report_json(B.dau_rows(spark, []), table, "order_amount",
                                     "2026-03-02").first()
    assert out.json == '{"today":{"09":10.50},"yesterday":{"23":null}}'


def test_event_lists_same_with_and_without_broadcast(spark, monkeypatch):
    events = ingest.decode_events(B.burst(spark, "a@1 b@11 c@21 a@400 b@410 c@420 click@700"))
    cols = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]
    broadcast = {tuple(tuple(v) if isinstance(v, list) else v for v in r)
                 for r in alerts.alert_backfill(events).select(*cols).collect()}
    monkeypatch.setattr(alerts, "BROADCAST_KEYS", 0)
    shuffled = {tuple(tuple(v) if isinstance(v, list) else v for v in r)
                for r in alerts.alert_backfill(events).select(*cols).collect()}
    assert broadcast == shuffled and broadcast


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_unthrottled_windows_take_their_event_lists_without_a_join(spark):
    events = ingest.decode_events(B.burst(spark, "a@1 b@11 c@21 a@12"))
    flagged = alerts.flag_coupon_abuse(events)
    assert "Join" not in _plan(flagged)
    assert {len(r.events) for r in flagged.collect()} == {3, 4}


def test_many_alerts_are_not_broadcast(spark):
    claims = spark.range(900).select(
        "id", (F.col("id") % 300).cast("string").alias("mid"), F.col("id").alias("seq"),
        F.col("id").cast("string").alias("uid"), F.lit("coupon").alias("event_id"),
        F.lit("1").alias("item_id"), F.lit(B.BASE_MS).alias("ts"))
    found = alerts.alert_backfill(claims)
    assert found.count() * 60 > 100_000 and "strategy=broadcast" not in _plan(found)
