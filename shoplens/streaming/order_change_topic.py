"""Publish every order change of the feed, and restore the order table from the topic.

    python -m shoplens.streaming.order_change_topic publish --input IN --topics T --checkpoint CP
    python -m shoplens.streaming.order_change_topic restore --topics T --stored ORDERS --table NEW

Each insert, update and delete becomes one message under its order id, with its
position in the feed. The checkpoint records the last published entry. Restoring
applies the change with the highest position to each stored order, so it does not
matter how messages were dealt over partitions or in which order they are read.
Names and phones are masked before the table is written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import orders
from shoplens.session import build_session
from shoplens.sources.tables import read_order_table
from shoplens.sources.topics import (CHANGE_MESSAGE, read_change_entries, trigger_kwargs,
                                     write_topic)
from shoplens.streaming.running import run_to_end

CHANGE_TOPIC = "shop_order_changes"


def start(spark: SparkSession, source: str, topics_path: str, checkpoint: str,
          database: str = orders.DATABASE, trigger: str = "2 seconds",
          kafka_servers: str | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Publish a folder of change entries."""
    entries = read_change_entries(spark, source, file_pattern=file_pattern)
    messages = orders.change_messages(entries, database).withColumn("topic", F.lit(CHANGE_TOPIC))
    return (write_topic(messages, topics_path, checkpoint, kafka_servers)
            .trigger(**trigger_kwargs(trigger)).queryName("order_change_topic").start())


def read_messages(spark: SparkSession, topics_path: str) -> DataFrame:
    """All published changes of a topic folder."""
    return (spark.read.schema(f"{CHANGE_MESSAGE}, topic string").parquet(topics_path)
                 .where(F.col("topic") == CHANGE_TOPIC).drop("topic"))


def restore(stored: DataFrame, messages: DataFrame, table_path: str) -> None:
    """Write the stored orders with all changes applied to a new location, by create_date."""
    current = orders.apply_changes(stored, orders.message_changes(messages))
    (current.repartitionByRange("create_date", "id").write.mode("errorifexists")
            .partitionBy("create_date").parquet(table_path))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    publish, rebuild = jobs.add_parser("publish"), jobs.add_parser("restore")
    for job in (publish, rebuild):
        job.add_argument("--topics", required=True, help="topics folder")
    publish.add_argument("--input", required=True)
    publish.add_argument("--checkpoint", required=True)
    publish.add_argument("--database", default=orders.DATABASE)
    publish.add_argument("--kafka")
    publish.add_argument("--trigger", default="2 seconds")
    rebuild.add_argument("--stored", required=True, help="order table from before the changes")
    rebuild.add_argument("--table", required=True, help="a location that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session("order_change_topic")
    if args.job == "restore":
        restore(read_order_table(spark, args.stored), read_messages(spark, args.topics), args.table)
    else:
        run_to_end([start(spark, args.input, args.topics, args.checkpoint, args.database,
                          args.trigger, args.kafka)])


if __name__ == "__main__":
    main()
