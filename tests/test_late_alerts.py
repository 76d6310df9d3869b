"""Alerts that late events add, change or remove."""

import os

import pytest

from shoplens.functions.time import utc_date
from shoplens.operators import alerts, ingest, late_alerts
from shoplens.plans.alert_repair import repair
from shoplens.sources.tables import Tables, read_alert_table
from shoplens.sources.upsert import append_rows
from tests import builders as B


def rows(df):
    return {r.alert_id: tuple(map(str, (r.mid, r.uids, r.item_ids, r.events, r.ts)))
            for r in df.collect()}


def applied(live, changes):
    table = rows(live)
    for r in changes.collect():
        one = tuple(map(str, (r.mid, r.uids, r.item_ids, r.events, r.ts)))
        if r.change == "added":
            assert r.alert_id not in table
        else:
            assert (table.pop(r.alert_id) == one) == (r.change == "removed")
        if r.change != "removed":
            table[r.alert_id] = one
    return table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_turn_live_alerts_into_all(spark, tables_root, name):
    events = ingest.decode_events(Tables(spark, os.path.join(tables_root, name)).event_msgs)
    flagged = late_alerts.with_late(events)
    assert not flagged.where("late").isEmpty()
    live = alerts.alert_backfill(flagged.where("NOT late"))
    changes = late_alerts.alert_repair(events)
    assert applied(live, changes) == rows(alerts.alert_backfill(events))


def test_late_claims_add_and_late_clicks_remove(spark, tmp_path):
    # m1 gets its third account late, m2 a click, m3 a time in nanoseconds; m4 stays.
    spec = [("m1", "a", 0), ("m1", "b", 1), ("m2", "a", 2), ("m2", "b", 3), ("m2", "c", 4),
            ("m4", "a", 5), ("m4", "b", 6), ("m4", "c", 7), ("m9", "a", 900), ("m1", "c", 2),
            ("m2", None, 4)]
    texts = [B.event_json(m, u or "z", "coupon" if u else "clickItem", B.BASE_MS + s * 1000)
             for m, u, s in spec]
    texts += [B.event_json("m3", u, "coupon", B.BASE_MS * 1_000_000) for u in "abc"]
    events = ingest.decode_events(B.topic(spark, texts))
    changes = late_alerts.alert_repair(events).collect()
    assert {(r.mid, r.change) for r in changes} == {("m1", "added"), ("m2", "removed"),
                                                    ("m3", "added")}
    assert late_alerts.alert_repair(events, delay=10**15).where("mid <> 'm3'").isEmpty()

    live = alerts.alert_backfill(late_alerts.with_late(events).where("NOT late"))
    paths = [str(tmp_path / n) for n in ("live", "late", "repaired", "late2", "again")]
    append_rows(live.withColumn("alert_date", utc_date("ts")), paths[0], "alert_date")
    repair(events, *paths[:3])
    assert spark.read.parquet(paths[1]).count() == 5
    expected = rows(alerts.alert_backfill(events))
    assert rows(read_alert_table(spark, paths[2])) == expected
    repair(events, *paths[2:][:1], *paths[3:])
    assert rows(read_alert_table(spark, paths[4])) == expected
