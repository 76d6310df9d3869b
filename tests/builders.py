"""Small hand-built inputs in the raw tables' shapes (all values made up for the tests)."""

from __future__ import annotations

import datetime
import json

from shoplens.schemas import (CHANGE_ENTRY_SCHEMA, DAU_TABLE_SCHEMA, ORDER_FIELDS,
                              ORDER_TABLE_SCHEMA, POST_SCHEMA, TOPIC_SCHEMA)

# A whole minute: 2026-03-02 00:00:00 UTC in epoch milliseconds.
BASE_MS = 1772409600000


def at(ms: int) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc)


def topic(spark, values: list[str], start_seq: int = 1):
    rows = [(start_seq + i, at(BASE_MS + i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def event_json(mid, uid, event_id, ts, item=1, **extra) -> str:
    body = {"logType": "event", "mid": mid, "uid": uid, "appId": "shop_app", "area": "north",
            "os": "android", "eventId": event_id, "pageId": 1, "nextPageId": 2,
            "itemId": item, "ts": ts}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


def launch_json(mid, uid, ts, **extra) -> str:
    body = {"logType": "startup", "mid": mid, "uid": uid, "os": "android", "appId": "shop_app",
            "area": "north", "channel": "store_a", "version": "1.0.0", "ts": ts}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False)


def burst(spark, spec: str, mid: str = "mid_1"):
    """Events from a spec like 'a@1 b@11 click@15': account@seconds after BASE_MS.

    'click' is a product click, 'null' a coupon claim without an account.
    """
    values = []
    for i, token in enumerate(spec.split()):
        who, sec = token.split("@")
        ts = BASE_MS + int(float(sec) * 1000)
        if who == "click":
            values.append(event_json(mid, "z", "clickItem", ts, item=i))
        else:
            values.append(event_json(mid, None if who == "null" else who, "coupon", ts, item=i))
    return topic(spark, values)


def posts(spark, bodies: list[str], received_ms: int = BASE_MS):
    rows = [(i + 1, at(received_ms + i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, POST_SCHEMA)


def image(order: dict) -> list[dict]:
    return [{"name": k, "value": "" if order.get(k) is None else str(order[k]),
             "is_null": order.get(k) is None} for k in ORDER_FIELDS if k in order]


def order(id_, create_time="2026-03-02 10:15:00", amount="12.50", consignee="Alex",
          tel="10012345678", status="1001") -> dict:
    return {"id": id_, "province_id": "1", "consignee": consignee, "order_comment": None,
            "consignee_tel": tel, "order_status": status, "payment_way": "1",
            "user_id": "100", "img_url": "http://img.invalid/x.jpg", "total_amount": amount,
            "expire_time": "2026-03-02 10:30:00", "delivery_address": "1 Test Rd",
            "create_time": create_time, "operate_time": None, "tracking_no": None,
            "parent_order_id": None, "out_trade_no": "T1", "trade_body": "item"}


def entry(seq, orders_after=(), orders_before=(), event_type="INSERT", schema="shop",
          table="order_info", entry_type="ROWDATA", log_file="binlog.0000001", log_pos=None):
    rows = None
    if entry_type == "ROWDATA":
        afters = [image(o) for o in orders_after]
        befores = [image(o) for o in orders_before]
        n = max(len(afters), len(befores))
        rows = [{"before": befores[i] if i < len(befores) else [],
                 "after": afters[i] if i < len(afters) else []} for i in range(n)]
    return (seq, log_file, log_pos if log_pos is not None else seq * 100, at(BASE_MS + seq),
            schema, table, entry_type, event_type if entry_type == "ROWDATA" else None, rows)


def entries(spark, items):
    return spark.createDataFrame(list(items), CHANGE_ENTRY_SCHEMA)


def empty_orders(spark):
    return spark.createDataFrame([], ORDER_TABLE_SCHEMA)


def dau_rows(spark, rows):
    return spark.createDataFrame(rows, DAU_TABLE_SCHEMA)
