"""Streaming job: masked, typed orders from the order topic, upserted by id.

The topic holds one JSON object per inserted order, as the change-feed relay
publishes them. Rejected messages are kept with their place and a reason, not
their text, which may name a customer. Orders are appended to the same table,
in the same way, as by the job that reads the change feed itself.

    python -m shoplens.streaming.order_topic_stream --input TOPIC --table TABLE --checkpoint CP
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import orders
from shoplens.session import build_session
from shoplens.sources.tables import write_order_table
from shoplens.sources.topics import read_order_topic, trigger_kwargs
from shoplens.sources.upsert import append_rejects
from shoplens.streaming.running import run_to_end

TRIGGER = "3 seconds"


def process_batch(messages: DataFrame, table_path: str, rejects_path: str) -> None:
    messages = messages.persist()
    try:
        decoded = orders.topic_orders(messages)
        malformed = (decoded.where(~F.col("valid"))
                            .select("seq", "row_index", F.lit(None).cast("string").alias("id"),
                                    F.lit("malformed").alias("reason")))
        valid = decoded.where("valid").drop("valid")
        append_rejects(orders.order_rejects(valid).unionByName(malformed), rejects_path)
        write_order_table(orders.to_order_rows(valid), table_path)
    finally:
        messages.unpersist()


def start(spark: SparkSession, source: str, table_path: str, checkpoint: str,
          rejects_path: str | None = None, trigger: str = TRIGGER,
          kafka_servers: str | None = None) -> StreamingQuery:
    rejects = rejects_path or f"{table_path.rstrip('/')}_rejects"
    return (read_order_topic(spark, source, kafka_servers).writeStream
            .foreachBatch(lambda df, _: process_batch(df, table_path, rejects))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs(trigger)).queryName("order_topic_stream").start())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="topic folder, or topic with --kafka")
    parser.add_argument("--table", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--rejects")
    parser.add_argument("--kafka")
    parser.add_argument("--trigger", default=TRIGGER)
    args = parser.parse_args(argv)
    run_to_end([start(build_session("order_topic_stream"), args.input, args.table,
                      args.checkpoint, args.rejects, args.trigger, args.kafka)])


if __name__ == "__main__":
    main()
