"""Texts that are almost JSON objects, impossible times, and long alert windows."""

import json

import pytest
from pyspark.sql.functions import lit
from pyspark.sql import functions as F

from shoplens.functions.amounts import parse_amount
from shoplens.operators import activity, alerts, ingest
from tests import builders as B

# Made-up bodies: text, and whether it is one JSON object.
BODIES = [
    ('{"mid": "m", "ts": 1}', True),
    (' \t{"mid": "m", "ts": 1}\n', True),
    ('{"mid": "a", "mid": "m", "ts": 1}', True),
    ('{"mid": "m", "ts": 1} x', False),
    ('{"mid": "m", "ts": 1}{"mid": "m", "ts": 1}', False),
    ('{"mid": "m", "ts": 1}, {"mid": "m", "ts": 1}', False),
    ('{"mid": "m", "ts": 1}]', False),
    ('{"mid": "m", "ts": 1}] x', False),
    ('{"mid": "m", "ts": 1}} x', False),
    ('{"mid": "m", "ts": 1},', False),
    ("{'mid': 'm', 'ts': 1}", False),
    ('{"mid": "m\nm", "ts": 1}', False),
    ('[{"mid": "m", "ts": 1}]', False),
    ('"mid"', False),
    ("null", False),
    ('{"mid": "m"', False),
]


def test_posts_and_messages_accept_exactly_the_json_objects(spark):
    texts = [text for text, _ in BODIES]
    wanted = [i + 1 for i, (_, valid) in enumerate(BODIES) if valid]
    posts = ingest.stamp_logs(B.posts(spark, texts)).collect()
    assert sorted(r.post_id for r in posts) == wanted
    messages = B.topic(spark, texts)
    assert sorted(r.seq for r in ingest.decode_startups(messages).collect()) == wanted
    rejects = ingest.message_rejects(messages, "startup_msgs").collect()
    assert {r.reason for r in rejects} == {"malformed"}
    assert len(rejects) == len(BODIES) - len(wanted)


def test_blank_bodies_are_empty(spark):
    rows = ingest.post_rejects(B.posts(spark, ["", " \t\n", None, "x"])).collect()
    assert [r.reason for r in sorted(rows, key=lambda r: r.post_id)] == ["empty"] * 3 + ["malformed"]


def test_amounts_end_with_the_text(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",)], "a string")
    assert [r[0] is None for r in rows.select(parse_amount("a")).collect()] == [False, True]


@pytest.mark.parametrize("ts", [9223372036854775807, -9223372036854775808, 1772409600000000])
def test_a_time_without_a_day_leaves_the_other_rows(spark, ts):
    launches = ingest.decode_startups(B.topic(
        spark, [B.launch_json("m1", "u", B.BASE_MS), B.launch_json("m2", "u", ts)]))
    assert [r.log_date for r in activity.with_log_time(launches).orderBy("seq").collect()] == [
        "2026-03-02", None]
    assert [r.mid for r in activity.first_startups(launches).collect()] == ["m1"]
    events = B.burst(spark, "a@1 b@11 c@21").union(
        B.topic(spark, [B.event_json("m2", "u", "coupon", ts)], 50))
    assert alerts.alert_backfill(ingest.decode_events(events)).count() > 0


def test_alert_windows_of_an_hour_equal_per_event_expansion(spark):
    hour, slide = 3_600_000, 300_000
    events = ingest.decode_events(B.burst(
        spark, "a@1 b@1700 c@3500 d@3700 click@9000 a@9100 b@12000 c@12500 a@20000 b@21000"))
    found = {(r.mid, r.ts, tuple(r.uids)) for r in
             alerts.flag_coupon_abuse(events, length=hour, slide=slide).collect()}
    each = (alerts.sliding_events(events, hour, slide).join(events, ["seq", "mid"])
                  .groupBy("mid", F.unix_millis("window_end").alias("ts"))
                  .agg(F.array_sort(F.collect_set(F.when(F.col("event_id") == "coupon", F.col("uid"))))
                        .alias("uids"), F.bool_or(F.col("event_id") == "clickItem").alias("click"))
                  .where("size(uids) >= 3 AND NOT click"))
    assert found == {(r.mid, r.ts, tuple(r.uids)) for r in each.collect()} and found


@pytest.mark.parametrize("body, others", [
    ('{"long": 12345678901234567890123456789012345678901, "far": 1e400}',
     '"long": 12345678901234567890123456789012345678901, "far": 1e400'),
    ('{"ts": "old \\"x\\"", "far": 1e400}', '"far": 1e400'),
    ('{"far": 1e400, "ts" : -1.5e3 }', '"far": 1e400'),
    (' {\n} ', ''),
    ('{"ts": {"ts": 1}, "a": [1, "}"]}', '"a": [1, "}"]'),
    ('{"a": {"ts": 1}, "ts": 2}', '"a": {"ts": 1}'),
    ('{"a": {"ts": 1},\r\n "b": "ü"}', '"a": {"ts": 1}, "b": "ü"'),
    ('{"\\u0074s": 5, "a": {"ts": 1}}', '"a": {"ts": 1}'),
])
def test_stamping_leaves_other_members_as_written(spark, body, others):
    def read(text):
        return json.loads(text, parse_int=str, parse_float=str,
                          object_pairs_hook=lambda pairs: sorted(pairs))

    posts = B.posts(spark, [body])
    [value] = [r.value for r in ingest.stamp_logs(posts).collect()]
    expected = "{" + others + ("," if others else "") + f'"ts": {B.BASE_MS}' + "}"
    assert read(value) == read(expected) and "\n" not in value
    again = posts.withColumn("body", lit(value))
    assert read(ingest.stamp_logs(again).first().value) == read(expected)


@pytest.mark.parametrize("factor", [1000, 1_000_000])
def test_times_in_finer_units_raise_alerts(spark, factor):
    ts = B.BASE_MS * factor
    claims = B.topic(spark, [B.event_json("m", uid, "coupon", ts + i)
                             for i, uid in enumerate("abc")])
    found = alerts.alert_backfill(ingest.decode_events(claims)).collect()
    ends = {end // 60_000: end for end in range(ts - ts % 5000 + 5000, ts + 300_001, 5000)}
    assert {r.alert_id: r.ts for r in found} == {f"m_{m}": end for m, end in ends.items()}
    assert all(r.uids == ["a", "b", "c"] and r.events == ["coupon"] * 3 for r in found)


def test_estimates_have_no_row_without_a_day(spark):
    launches = ingest.decode_startups(B.topic(
        spark, [B.launch_json("m1", "u", B.BASE_MS), B.launch_json("m2", "u", 1 << 60)]))
    assert [r.log_date for r in activity.dau_approx(launches).collect()] == ["2026-03-02"]
