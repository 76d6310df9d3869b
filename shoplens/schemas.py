"""Fixed schemas of the raw inputs, the records the jobs decode, and the stored tables.

Nothing is inferred from data: every reader and decoder uses these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A message on a topic: delivery order, arrival time, and the JSON text.
TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A request body posted to the log collector.
POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

_COLUMN_VALUE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("is_null", T.BooleanType()),
])

# One binlog entry of the database change feed; `rows` holds before and
# after images as (name, value, is_null) lists, every value as text.
CHANGE_ENTRY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("log_pos", T.LongType()),
    T.StructField("execute_time", T.TimestampType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("before", T.ArrayType(_COLUMN_VALUE)),
        T.StructField("after", T.ArrayType(_COLUMN_VALUE)),
    ]))),
])

# Launch log members as sent by the app, and the column each becomes.
LAUNCH_FIELDS = [
    ("mid", "mid"), ("uid", "uid"), ("appId", "app_id"), ("area", "area"),
    ("os", "os"), ("channel", "channel"), ("logType", "log_type"), ("version", "version"),
]

# Event log members as sent by the app, and the column each becomes.
EVENT_FIELDS = [
    ("mid", "mid"), ("uid", "uid"), ("appId", "app_id"), ("area", "area"),
    ("os", "os"), ("logType", "log_type"), ("eventId", "event_id"), ("pageId", "page_id"),
    ("nextPageId", "next_page_id"), ("itemId", "item_id"),
]

# The active-device table: each device's first launch of a UTC day.
DAU_COLUMNS = ["mid", "uid", "app_id", "area", "os", "channel", "log_type", "version",
               "ts", "log_date", "log_hour"]
DAU_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DAU_COLUMNS[:8]]
    + [T.StructField("ts", T.LongType()),
       T.StructField("log_date", T.StringType()),
       T.StructField("log_hour", T.StringType())]
)

# The order_info columns of the shop database, in table order.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
    "trade_body",
]

# The order table: masked orders with a decimal amount and creation day and hour.
ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]
AMOUNT_TYPE = T.DecimalType(18, 2)
ORDER_TABLE_SCHEMA = T.StructType([
    T.StructField(c, AMOUNT_TYPE if c == "total_amount" else T.StringType())
    for c in ORDER_COLUMNS
])

# The order table location holds appended rows; the row of an id with the
# highest version (the feed's own order, whichever batch wrote it) is current.
# Rows loaded from an earlier writer carry no version and lose to any feed row.
ORDER_VERSION = ["seq", "row_index"]
ORDER_LOG_SCHEMA = T.StructType(ORDER_TABLE_SCHEMA.fields + [
    T.StructField("seq", T.LongType()),
    T.StructField("row_index", T.IntegerType()),
])

# Stored alerts, keyed by device and minute; the row with the latest ts is current.
ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]
ALERT_TABLE_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("mid", T.StringType()),
    T.StructField("uids", T.ArrayType(T.StringType())),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("events", T.ArrayType(T.StringType())),
    T.StructField("ts", T.LongType()),
    T.StructField("alert_date", T.StringType()),
])

# Raw input tables by name.
RAW_SCHEMAS = {
    "log_posts": POST_SCHEMA,
    "startup_msgs": TOPIC_SCHEMA,
    "event_msgs": TOPIC_SCHEMA,
    "change_entries": CHANGE_ENTRY_SCHEMA,
    "dau_store": DAU_TABLE_SCHEMA,
    "order_store": ORDER_TABLE_SCHEMA,
}
