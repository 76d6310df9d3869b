"""Streaming job: relay the change feed's order inserts to the order topic.

Keeps the INSERT entries into order_info of the subscribed database that hold
rows, and publishes each row's after-image as one JSON object of text
values. The checkpoint records the last relayed entry, so a restart resumes
after it; redelivered entries are relayed again, as the feed delivers them.

    python -m shoplens.streaming.change_feed_relay --input IN --topics T --checkpoint CP
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import orders
from shoplens.session import build_session
from shoplens.sources.topics import read_change_entries, trigger_kwargs, write_topic

ORDER_TOPIC = "shop_order"


def start(spark: SparkSession, source: str, topics_path: str, checkpoint: str,
          database: str = orders.DATABASE, trigger: str = "2 seconds",
          kafka_servers: str | None = None, max_files_per_trigger: int | None = None,
          file_pattern: str | None = None
          ) -> StreamingQuery:
    entries = read_change_entries(spark, source, max_files_per_trigger, file_pattern)
    messages = orders.relay_changes(entries, database).withColumn("topic", F.lit(ORDER_TOPIC))
    return (write_topic(messages, topics_path, checkpoint, kafka_servers)
            .trigger(**trigger_kwargs(trigger)).queryName("change_feed_relay").start())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True)
    parser.add_argument("--topics", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--database", default=orders.DATABASE)
    parser.add_argument("--kafka")
    parser.add_argument("--trigger", default="2 seconds")
    args = parser.parse_args(argv)
    spark = build_session("change_feed_relay")
    start(spark, args.input, args.topics, args.checkpoint, args.database, args.trigger,
          args.kafka).awaitTermination()


if __name__ == "__main__":
    main()
