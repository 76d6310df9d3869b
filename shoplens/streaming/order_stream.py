"""Streaming job: masked, typed orders from the change feed, upserted by id.

Each micro-batch keeps the order inserts of the subscribed database, flattens
their after-images, writes rejected orders (reason and id only) to their own
folder, masks name and phone before anything else is written, and appends
the orders to the order table, partitioned by create_date, tagged with the
feed's seq and row index. Reading the table keeps the highest of those
per id, which upserts by id: a later insert replaces an earlier one, even
on another day. A batch appends only its own rows, whatever the table's
size, and a batch replayed after a failure adds identical rows, which the
read collapses.

    python -m shoplens.streaming.order_stream --input IN --table TABLE --checkpoint CP
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import orders
from shoplens.session import build_session
from shoplens.sources.counts import Counter
from shoplens.sources.tables import write_order_table
from shoplens.sources.topics import preview_stream, read_change_entries, trigger_kwargs
from shoplens.sources.upsert import append_rejects
from shoplens.streaming.running import run_to_end

TRIGGER = "3 seconds"


def process_batch(entries: DataFrame, batch_id: int, table_path: str, rejects_path: str,
                  database: str, counter: Counter | None = None) -> None:
    entries = entries.persist()
    try:
        feed = orders.feed_orders(entries, database)
        if counter:
            counter.add(orders.checked_orders(feed), batch_id)
        append_rejects(orders.order_rejects(feed), rejects_path)
        write_order_table(orders.to_order_rows(feed), table_path)
    finally:
        entries.unpersist()


def start(spark: SparkSession, source: str, table_path: str, checkpoint: str,
          rejects_path: str | None = None, trigger: str = TRIGGER,
          database: str = orders.DATABASE, max_files_per_trigger: int | None = None,
          file_pattern: str | None = None, counts_path: str | None = None) -> StreamingQuery:
    """Start the job over a folder of change entries."""
    counter = Counter(counts_path, "order_stream", checkpoint) if counts_path else None
    rejects = rejects_path or f"{table_path.rstrip('/')}_rejects"
    stream = read_change_entries(spark, source, max_files_per_trigger, file_pattern)
    return (stream.writeStream
                  .foreachBatch(lambda df, bid: process_batch(df, bid, table_path, rejects,
                                                              database, counter))
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/orders")
                  .trigger(**trigger_kwargs(trigger)).queryName("order_stream").start())


def import_stored(stored: DataFrame, table_path: str) -> None:
    """Load orders stored by an earlier writer into the table location, by create_date."""
    write_order_table(stored.repartitionByRange("create_date", "id"), table_path, mode="append")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--rejects")
    parser.add_argument("--counts", help="table of rows read and rejected per batch")
    parser.add_argument("--database", default=orders.DATABASE)
    parser.add_argument("--trigger", default=TRIGGER)
    parser.add_argument("--preview", type=int, default=0,
                        help="also print this many masked orders of every batch")
    args = parser.parse_args(argv)
    spark = build_session("order_stream")
    queries = [start(spark, args.input, args.table, args.checkpoint, args.rejects, args.trigger,
                     args.database, counts_path=args.counts)]
    if args.preview:
        rows = orders.to_order_rows(orders.feed_orders(read_change_entries(spark, args.input),
                                                       args.database))
        queries.append(preview_stream(rows, args.preview)
                       .trigger(**trigger_kwargs(args.trigger)).queryName("order_preview").start())
    run_to_end(queries)


if __name__ == "__main__":
    main()
