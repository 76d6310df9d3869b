"""Reports and relaying jobs on a few made-up rows whose results are worked out by hand."""

import json
from decimal import Decimal

from shoplens.operators import activity, ingest, orders, revenue, rings
from shoplens.streaming import change_feed_relay, log_collection
from tests import builders as B

DAY = "2026-03-02"


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def active(spark, *device_days):
    """Active-device rows from (mid, day, channel, version, ts)."""
    return B.dau_rows(spark, [(mid, "u", "app", "north", "android", channel, "startup", version,
                               ts, day, "09") for mid, day, channel, version, ts in device_days])


def test_returning_devices_by_first_day(spark):
    days = {"a": ["2026-03-01", "2026-03-02", "2026-03-08"], "b": ["2026-03-01", "2026-03-03"],
            "c": ["2026-03-02", "2026-03-03"]}
    table = active(spark, *[(mid, day, "x", "1", 1) for mid, own in days.items() for day in own])
    found = rows(activity.dau_retention(table), "log_date", "new_devices", "active_after_1",
                 "share_after_1", "active_after_7", "active_after_30")
    # The table ends on the 8th: only the first day's devices can be seen a week later.
    assert sorted(found) == [("2026-03-01", 2, 1, 0.5, 1, None), ("2026-03-02", 1, 1, 1.0, None, None)]


def test_channels_are_grouped_as_stored(spark):
    table = active(spark, ("a", DAY, "web", "1", 1), ("b", DAY, "Web", "1", 1),
                   ("c", DAY, "web", None, 1), ("d", DAY, "web", "1", 1),
                   ("e", "2026-03-03", "web", "1", 1))
    found = rows(activity.dau_by_channel(table, DAY), "channel", "version", "devices")
    assert sorted(found, key=str) == [("Web", "1", 1), ("web", "1", 2), ("web", None, 1)]


def test_device_days_stored_twice(spark):
    table = active(spark, ("a", DAY, "x", "1", 7), ("a", DAY, "x", "1", 7), ("a", DAY, "x", "1", 5),
                   ("b", DAY, "x", "1", 1), ("b", "2026-03-03", "x", "1", 1))
    assert rows(activity.dau_store_duplicates(table), "mid", "log_date", "copies", "distinct_ts",
                "first_ts") == [("a", DAY, 3, 2, 5)]


def changed(spark, *entries):
    return orders.merged_days(B.empty_orders(spark), B.entries(spark, entries), [DAY])


def test_provinces_sum_known_amounts(spark):
    made = [B.order("1", amount="1.10"), B.order("2", amount="2.20"), B.order("3", amount="n/a"),
            B.order("4", create_time=f"{DAY} 11:00:00", amount=None) | {"province_id": "2"},
            B.order("5", create_time="2026-03-03 10:00:00")]
    found = rows(revenue.revenue_by_province(changed(spark, B.entry(1, made)), DAY),
                 "province_id", "create_hour", "orders", "amount")
    assert sorted(found) == [("1", "10", 3, Decimal("3.30")), ("2", "11", 1, None)]


def test_statuses_follow_updates_and_deletes(spark):
    made = [B.order(i) for i in "123"]
    merged = changed(spark, B.entry(1, made),
                     B.entry(2, [B.order("1", status="1002")], [made[0]], event_type="UPDATE"),
                     B.entry(3, [], [made[1]], event_type="DELETE"))
    found = {tuple(r) for r in orders.status_by_hour(merged, DAY).select(
        "create_hour", "order_status", "orders").collect()}
    assert found == {("10", "1002", 1), ("10", "1001", 1)}


def test_rings_with_the_alerts_on_their_devices(spark):
    # Three accounts claim on m1 within a minute, and one of them later on m2 with another account.
    events = ingest.decode_events(B.burst(spark, "a@1 b@2 c@3", "m1")
                                  .union(B.burst(spark, "c@900 d@901", "m2"))
                                  .union(B.burst(spark, "x@1 y@2", "m3")))
    found = rows(rings.alert_rings_report(events), "ring_id", "ring_accounts", "ring_devices",
                 "alerts", "alerted_devices", "first_alert_ts", "last_alert_ts")
    # The windows ending at 5 to 300 seconds alert, which lie in six minutes.
    assert found == [("a", 4, 2, 6, 1, B.BASE_MS + 55_000, B.BASE_MS + 300_000)]


def test_relay_publishes_each_inserted_order(spark, tmp_path):
    source, topics = str(tmp_path / "in"), str(tmp_path / "topics")
    B.entries(spark, [B.entry(1, [B.order("1", amount="9.5"), B.order("2")]),
                      B.entry(2, [B.order("3")], schema="shop_staging"),
                      B.entry(3, [B.order("1")], [B.order("1")], event_type="UPDATE"),
                      ]).write.parquet(source)
    change_feed_relay.start(spark, source, topics, str(tmp_path / "cp"),
                            trigger="available-now").awaitTermination()
    found = spark.read.parquet(topics).orderBy("seq", "row_index").collect()
    assert [(r.seq, r.topic, json.loads(r.value)["id"]) for r in found] == [
        (1, "shop_order", "1"), (1, "shop_order", "2")]
    assert json.loads(found[0].value)["total_amount"] == "9.5"


def test_collector_stamps_routes_and_archives_every_post(spark, tmp_path):
    source, out = str(tmp_path / "in"), {k: str(tmp_path / k) for k in ("archive", "topics", "bad")}
    B.posts(spark, ['{"logType":"startup","mid":"m","ts":5}', '{"logType":"event","mid":"m"}',
                    "{cut", ""]).write.parquet(source)
    for query in log_collection.start(spark, source, out["archive"], out["topics"], out["bad"],
                                      str(tmp_path / "cp"), trigger="available-now"):
        query.awaitTermination()
    sent = spark.read.parquet(out["topics"]).orderBy("post_id").collect()
    stamps = [json.loads(r.value)["ts"] for r in sent]
    assert stamps == [B.BASE_MS, B.BASE_MS + 1] and sent[0].topic != sent[1].topic
    archived = spark.read.text(out["archive"]).collect()
    assert {r.value for r in archived} == {r.value for r in sent}
    assert {str(r.log_date) for r in archived} == {DAY}
    reasons = spark.read.parquet(out["bad"]).orderBy("post_id").select("post_id", "reason").collect()
    assert [tuple(r) for r in reasons] == [(3, "malformed"), (4, "empty")]
