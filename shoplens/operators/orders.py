"""Orders from the database change feed: filter, flatten, decode, mask and merge.

A feed order is the after-image of one changed row of an INSERT into
`order_info` of the subscribed database. Every image value is text. Orders
without an id or a usable creation time are rejected (the rejects carry no
name, phone or address); accepted ones are masked before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.amounts import parse_amount
from shoplens.functions.json import with_members
from shoplens.functions.masking import mask_name, mask_phone
from shoplens.functions.time import order_date, order_hour
from shoplens.schemas import ORDER_COLUMNS, ORDER_FIELDS

DATABASE = "shop"
ORDER_TABLE = "order_info"
ROW_DATA = "ROWDATA"
INSERT = "INSERT"
# Shortest create_time from which a day and an hour can be cut (yyyy-MM-dd HH).
MIN_CREATE_TIME = 13


def filter_changes(entries: DataFrame, database: str = DATABASE, table: str = ORDER_TABLE,
                   event_type: str = INSERT) -> DataFrame:
    """Entries that change rows of `database.table` with the given event type and hold rows."""
    return entries.where(
        (F.col("entry_type") == F.lit(ROW_DATA))
        & (F.col("event_type") == F.lit(event_type))
        & (F.col("schema_name") == F.lit(database))
        & (F.col("table_name") == F.lit(table))
        & (F.size("rows") > 0))


def changed_rows(entries: DataFrame) -> DataFrame:
    """One row per element of `rows`: the entry's columns plus row_index, before and after."""
    return (entries.select("*", F.posexplode("rows").alias("row_index", "_row"))
                   .withColumn("row_index", F.col("row_index").cast("int"))
                   .withColumn("before", F.col("_row.before"))
                   .withColumn("after", F.col("_row.after"))
                   .drop("_row", "rows"))


def image_map(image: Column) -> Column:
    """An image as a map from column name to value text (SQL NULL reads as the empty text)."""
    return F.map_from_entries(F.transform(image, lambda c: F.struct(c["name"], c["value"])))


def relay_changes(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """(seq, row_index, key, value): each inserted order row's id and its after-image as JSON."""
    rows = changed_rows(filter_changes(entries, database))
    return rows.select("seq", "row_index", image_id(F.col("after")).alias("key"),
                       F.to_json(image_map(F.col("after"))).alias("value"))


def image_id(image: Column) -> Column:
    """The order id of an image, NULL when missing or empty."""
    return F.nullif(F.element_at(image_map(image), F.lit("id")), F.lit(""))


def change_messages(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """(seq, row_index, log_file, log_pos, op, key, value) of every changed order row.

    One message per insert, update or delete, redelivered ones included. `key` is
    the order id, `value` the after-image as a JSON object of texts, NULL for
    deletes. The feed position travels with each message, so that readers can tell
    an order's newest state in whatever order messages reach them.
    """
    rows = changed_rows(_order_changes(entries, database))
    deleted = F.col("event_type") == F.lit("DELETE")
    return rows.select("seq", "row_index", "log_file", "log_pos", F.col("event_type").alias("op"),
                       image_id(F.when(deleted, F.col("before")).otherwise(F.col("after")))
                       .alias("key"),
                       F.when(~deleted, F.to_json(image_map(F.col("after")))).alias("value"))


def message_changes(messages: DataFrame) -> DataFrame:
    """The changes told by `change_messages`, as versioned order rows.

    Messages that are neither deletes nor JSON objects are left out, like images
    that would be rejected.
    """
    parsed = with_members(messages, "value", [], ORDER_FIELDS)
    deleted = F.col("op") == F.lit("DELETE")
    fields = [F.when(deleted, F.col("key") if c == "id" else F.lit(None))
               .otherwise(F.col(f"_m.r.{c}")).alias(c) for c in ORDER_FIELDS]
    return _versioned(parsed.where(deleted | F.col("_m.obj"))
                      .select(*CHANGE_ORDER, deleted.alias("_deleted"), *fields), CHANGE_ORDER)


def image_fields(image: Column) -> list[Column]:
    """The order_info columns read out of an image, as text, in table order."""
    m = image_map(image)
    return [F.element_at(m, F.lit(name)).alias(name) for name in ORDER_FIELDS]


def feed_orders(entries: DataFrame, database: str = DATABASE,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """(seq, row_index, `keep`, <order_info columns as text>) of every inserted order row."""
    rows = changed_rows(filter_changes(entries, database))
    return rows.select("seq", "row_index", *keep, *image_fields(F.col("after")))


def topic_orders(messages: DataFrame) -> DataFrame:
    """(seq, row_index, valid, <order_info columns as text>) of order-topic messages.

    `valid` is false for texts that are not one JSON object.
    """
    return with_members(messages, "value", [], ORDER_FIELDS).select(
        "seq", "row_index", F.col("_m.obj").alias("valid"),
        *[F.col(f"_m.r.{c}").alias(c) for c in ORDER_FIELDS])


def _reject_reason() -> Column:
    return (F.when(F.coalesce(F.length("id"), F.lit(0)) == 0, F.lit("no_id"))
             .when(F.coalesce(F.length("create_time"), F.lit(0)) < MIN_CREATE_TIME,
                   F.lit("bad_create_time")))


def accepted(orders: DataFrame) -> DataFrame:
    """Feed orders with a non-empty id and a create_time of at least 13 characters."""
    return orders.where(_reject_reason().isNull())


def checked_orders(orders: DataFrame) -> DataFrame:
    """(rejected): for every feed order whether it cannot be stored."""
    return orders.select(_reject_reason().isNotNull().alias("rejected"))


def order_rejects(orders: DataFrame) -> DataFrame:
    """(seq, row_index, id, reason) of feed orders that cannot be stored; no personal fields."""
    return (orders.withColumn("reason", _reject_reason())
                  .where(F.col("reason").isNotNull())
                  .select("seq", "row_index",
                          F.when(F.length("id") > 0, F.col("id")).alias("id"), "reason"))


def decode_orders(orders: DataFrame) -> DataFrame:
    """Accepted feed orders with the amount as DECIMAL(18,2) (plain decimal text, else NULL)."""
    return (accepted(orders)
            .select("seq", "row_index", "id", "user_id", "province_id", "order_status",
                    "payment_way", "create_time",
                    parse_amount("total_amount").alias("total_amount")))


def order_row_columns() -> list[Column]:
    """Expressions turning an image's text columns into an order-table row: masked, typed, dated."""
    converted = {
        "consignee": mask_name("consignee"),
        "consignee_tel": mask_phone("consignee_tel"),
        "total_amount": parse_amount("total_amount"),
    }
    cols = [converted.get(c, F.col(c)).alias(c) for c in ORDER_FIELDS]
    return cols + [order_date("create_time").alias("create_date"),
                   order_hour("create_time").alias("create_hour")]


def to_order_rows(orders: DataFrame, keep: tuple[str, ...] = ("seq", "row_index")) -> DataFrame:
    """Accepted feed orders as order-table rows: masked, typed and dated."""
    return accepted(orders).select(*keep, *order_row_columns())


def latest_per_id(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per id: the one with the largest `order` key, all columns kept."""
    payload = [c for c in rows.columns if c != "id"]
    return (rows.groupBy("id")
                .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("r"))
                .select("id", *[F.col(f"r.{c}").alias(c) for c in payload]))


def upsert_orders(stored: DataFrame, incoming: DataFrame, columns: list[str] = ORDER_COLUMNS
                  ) -> DataFrame:
    """The order table after upserting order rows: incoming beats stored, then highest seq.

    Only `columns`, which include the id, are read and returned.
    `incoming` holds order-table rows with `seq` and `row_index`. Both sides
    meet in one aggregate keyed by id, so no join against the stored table is
    needed and a hot id cannot hold more than one row per map task.
    """
    inc = incoming.select(*columns, F.lit(1).alias("_src"), "seq", "row_index")
    old = stored.select(*columns, F.lit(0).alias("_src"),
                        F.lit(None).cast("bigint").alias("seq"),
                        F.lit(None).cast("int").alias("row_index"))
    return (latest_per_id(old.unionByName(inc), ["_src", "seq", "row_index"])
            .select(*columns))


def order_table(stored: DataFrame, entries: DataFrame, database: str = DATABASE,
                columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The stored orders upserted with the feed's accepted order inserts."""
    return upsert_orders(stored, to_order_rows(feed_orders(entries, database)), columns)


def order_table_days(stored: DataFrame, entries: DataFrame, days: list[str],
                     database: str = DATABASE) -> DataFrame:
    """The rows of `order_table` whose create_date is one of `days`, without rebuilding the rest.

    An id's row in the order table is its latest feed insert when the feed
    inserts it at all, else its stored row. So it is enough to upsert the
    feed into the stored rows of those days and keep the result's rows of
    those days: an id stored on another day either has a feed row, which
    wins anyway, or is not on those days. Only those days of the stored
    table are read (the filter reaches the scan), and the feed is parsed
    once, in the same aggregate.
    """
    on_days = F.col("create_date").isin(list(days))
    return (upsert_orders(stored.where(on_days), to_order_rows(feed_orders(entries, database)))
            .where(on_days))


# Order of changes in the feed: binlog file, position in it, row of the entry.
CHANGE_ORDER = ["log_file", "log_pos", "row_index"]


def feed_changes(entries: DataFrame, database: str = DATABASE,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Every order insert, update and delete of the feed as versioned order rows.

    (log_file, log_pos, row_index, `keep`, ORDER_COLUMNS, _deleted). Copies of
    one binlog position are equal changes, of which readers keep one per id.
    Inserts and updates carry their converted after-image, deletes only the id
    of their before-image; images that would be rejected are left out, so the
    change before them stands. One projection over the changed rows, so the
    feed is read once.
    """
    place = [*CHANGE_ORDER, *keep]
    deleted = F.col("event_type") == F.lit("DELETE")
    image = F.when(deleted, F.col("before")).otherwise(F.col("after"))
    return _versioned(changed_rows(_order_changes(entries, database))
                      .select(*place, deleted.alias("_deleted"), *image_fields(image)), place)


def table_changes(entries: DataFrame, table: str, fields: list[str], database: str = DATABASE
                  ) -> DataFrame:
    """(log_file, log_pos, row_index, id, `fields`, deleted): every change of a table, as text.

    Deletes carry their before-image, all others their after-image.
    """
    deleted = F.col("event_type") == F.lit("DELETE")
    image = image_map(F.when(deleted, F.col("before")).otherwise(F.col("after")))
    return changed_rows(_order_changes(entries, database, table)).select(
        *CHANGE_ORDER, *[F.element_at(image, F.lit(c)).alias(c) for c in ["id", *fields]],
        deleted.alias("deleted"))


def _order_changes(entries: DataFrame, database: str, table: str = ORDER_TABLE) -> DataFrame:
    """Entries that insert, update or delete rows of the database's table."""
    return entries.where((F.col("entry_type") == F.lit(ROW_DATA))
                         & (F.col("schema_name") == F.lit(database))
                         & (F.col("table_name") == F.lit(table))
                         & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))


def _versioned(flat: DataFrame, place: list[str]) -> DataFrame:
    """Changes in text columns as order-table rows, without images that would be rejected."""
    kept = F.when(F.col("_deleted"), F.col("id").isNotNull()).otherwise(_reject_reason().isNull())
    rows = flat.where(kept).select(*place, "_deleted", *order_row_columns())
    cols = [F.col(c) if c == "id" else F.when(~F.col("_deleted"), F.col(c)).alias(c)
            for c in ORDER_COLUMNS]
    return rows.select(*place, *cols, "_deleted")


def order_history(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """(id, version, valid_from, valid_to, ...): every state of each order in the feed.

    Each accepted insert or update gives a version, numbered from 1 in the
    feed's order. It is valid until the next change of the order, a delete
    included; the current version has no end. Redelivered changes count once,
    under their lowest seq. Names and phones are masked before any shuffle.
    An order's own changes are few, so they are put in order in one task.
    """
    changes = feed_changes(entries, database, keep=("seq", "execute_time"))
    in_order = Window.partitionBy("id").orderBy(*CHANGE_ORDER, "seq")
    place = F.struct(*CHANGE_ORDER)
    once = (changes.withColumn("_before", F.lag(place).over(in_order))
                   .where(~place.eqNullSafe(F.col("_before"))))
    return (once.select("*", F.count(F.when(~F.col("_deleted"), 1)).over(in_order).alias("version"),
                        F.col("execute_time").alias("valid_from"),
                        F.lead("execute_time").over(in_order).alias("valid_to"))
                .where(~F.col("_deleted"))
                .select("id", "version", "valid_from", "valid_to", *ORDER_COLUMNS[1:]))


def merge_changes(stored: DataFrame, entries: DataFrame, database: str = DATABASE,
                  columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """Apply every order insert, update and delete of the feed to the stored orders.

    For each id the last change in (log_file, log_pos, row) order decides: an
    insert or update puts its converted after-image, a delete removes the
    row; an id the feed never changes keeps its stored row.
    """
    return apply_changes(stored, feed_changes(entries, database), columns)


def apply_changes(stored: DataFrame, changes: DataFrame, columns: list[str] = ORDER_COLUMNS
                  ) -> DataFrame:
    """Stored orders with each id's last change applied, in one aggregate keyed by id."""
    old = stored.select(F.lit(None).cast("string").alias("log_file"),
                        F.lit(None).cast("bigint").alias("log_pos"),
                        F.lit(None).cast("int").alias("row_index"),
                        *columns, F.lit(False).alias("_deleted"))
    changed = changes.select(*CHANGE_ORDER, *columns, "_deleted").withColumn("_src", F.lit(1))
    merged = latest_per_id(old.withColumn("_src", F.lit(0)).unionByName(changed),
                           ["_src", *CHANGE_ORDER])
    return merged.where(~F.col("_deleted")).select(*columns)


def merged_days(stored: DataFrame, entries: DataFrame, days: list[str],
                database: str = DATABASE) -> DataFrame:
    """The rows of `merge_changes` whose create_date is one of `days`.

    An id's current row is its last change when the feed changes it at all,
    else its stored row; so merging the changes into the stored rows of
    those days alone and keeping the result's rows of those days is exact.
    Only those days of the stored table are read.
    """
    on_days = F.col("create_date").isin(list(days))
    return merge_changes(stored.where(on_days), entries, database).where(on_days)


def status_by_hour(current: DataFrame, date: str) -> DataFrame:
    """(create_hour, order_status, orders, amount) of the current orders created on the date."""
    return (current.where((F.col("create_date") == F.lit(date))
                          & F.col("create_hour").isNotNull())
                   .groupBy("create_hour", "order_status")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.sum("total_amount").cast("decimal(28,2)").alias("amount")))
