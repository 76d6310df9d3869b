"""Order messages that are dealt over partitions and read in any order."""

import os

from pyspark.sql import functions as F

from shoplens.operators import orders
from shoplens.plans import stream_runs
from shoplens.schemas import ORDER_COLUMNS
from shoplens.sources.tables import Tables, read_order_table, write_order_table
from shoplens.sources.topics import CHANGE_MESSAGE, from_kafka, to_kafka
from shoplens.streaming import order_change_topic, order_topic_stream
from tests import builders as B
from tests.test_stored_tables import same


def delivered(messages, partitions=3):
    """Messages as Kafka returns them, with offsets that tell nothing about the feed's order."""
    return (to_kafka(messages.withColumn("topic", F.lit("t")))
            .withColumn("partition", F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int"))
            .withColumn("offset", F.abs(F.xxhash64("value", "key")) % 1000)
            .withColumn("value", F.col("value").cast("binary")))


def test_the_order_table_is_restored_from_the_topic(spark, tables_root, tmp_path):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(tables_root, name)
        t = Tables(spark, folder)
        messages = stream_runs.order_change_topic(spark, folder)
        assert messages.count() == orders.changed_rows(t.change_entries.where(
            "entry_type = 'ROWDATA' AND schema_name = 'shop' AND table_name = 'order_info' "
            "AND event_type IN ('INSERT', 'UPDATE', 'DELETE')")).count()
        names = [field.split()[0] for field in CHANGE_MESSAGE.split(", ")]
        received = from_kafka(delivered(messages)).select(names)
        assert same(messages, received)
        order_change_topic.restore(t.order_store, received.orderBy(F.rand(3)),
                                   str(tmp_path / name))
        restored = spark.read.schema(t.order_store.schema).parquet(str(tmp_path / name))
        assert same(orders.merge_changes(t.order_store, t.change_entries),
                    restored.select(*ORDER_COLUMNS))


def test_changes_carry_their_order_and_place(spark):
    feed = B.entries(spark, [
        B.entry(7, [B.order("1"), B.order("")]),
        B.entry(8, [B.order("1", amount="3.00")], [B.order("1")], event_type="UPDATE"),
        B.entry(9, [], [B.order("1")], event_type="DELETE"),
        B.entry(10, [B.order("2")], schema="other")])
    rows = orders.change_messages(feed).orderBy("seq", "row_index").collect()
    assert [(r.seq, r.row_index, r.log_pos, r.op, r.key) for r in rows] == [
        (7, 0, 700, "INSERT", "1"), (7, 1, 700, "INSERT", None), (8, 0, 800, "UPDATE", "1"),
        (9, 0, 900, "DELETE", "1")]
    assert rows[3].value is None and '"total_amount":"3.00"' in rows[2].value


def test_an_older_order_never_wins(spark, tmp_path):
    feed = B.entries(spark, [B.entry(i, [B.order("1", amount=f"{i}.00")]) for i in range(1, 8)])
    rows = from_kafka(delivered(orders.relay_changes(feed))).select("seq", "row_index", "value")
    for number, order in enumerate((F.col("seq"), F.desc("seq"), F.rand(1))):
        table = str(tmp_path / str(number))
        messages = rows.orderBy(order).collect()
        for batch in (messages[:3], messages[3:]):
            order_topic_stream.process_batch(spark.createDataFrame(batch, rows.schema), table,
                                             table + "_rejects")
        assert [str(r.total_amount) for r in read_order_table(spark, table).collect()] == ["7.00"]
    # Messages of an earlier writer, without a place, rank below the others.
    old = delivered(orders.relay_changes(feed)).withColumn("headers", F.lit(None).cast(
        "array<struct<key string, value binary>>"))
    assert from_kafka(old).where("seq >= 0").isEmpty()
    write_order_table(orders.to_order_rows(orders.topic_orders(from_kafka(old))), table)
    assert [str(r.total_amount) for r in read_order_table(spark, table).collect()] == ["7.00"]
