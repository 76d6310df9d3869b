"""Batch jobs that rebuild the serving tables from the whole history.

    python -m shoplens.plans.backfill dau    --input TABLES --table OUT
    python -m shoplens.plans.backfill alerts --input TABLES --table OUT
    python -m shoplens.plans.backfill orders --input TABLES --table OUT
    python -m shoplens.plans.backfill order_history   --input TABLES --table OUT
    python -m shoplens.plans.backfill launch_sessions --input TABLES --table OUT
    python -m shoplens.plans.backfill order_attribution --input TABLES --table OUT
    python -m shoplens.plans.backfill product_sales   --input TABLES --table OUT

`dau` rebuilds the active-device table from the stored rows and the whole
launch topic (stored rows win), partitioned by log_date. `alerts` computes
the coupon-abuse alerts of the whole event topic, one per device and minute,
partitioned by the alert's UTC day. `orders` applies every order insert,
update and delete of the change feed to the stored orders, partitioned by
create_date. `order_history` keeps every version of each order with its
validity period, also by create_date. `launch_sessions` attributes the events to
the launches they follow, by the launch's UTC day. `order_attribution` credits
each order to a launch, by create_date, and `product_sales` sums up what was
ordered and paid per product. Each writes a complete new table and refuses a location that
already exists, so nothing stored is ever replaced; rows are range-partitioned
on the table's day and key first, so each task writes few, evenly sized files
even when one day or key is hot.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.time import utc_date
from shoplens.operators import activity, alerts, ingest, orders, sessions
from shoplens.plans import catalog
from shoplens.session import build_session
from shoplens.sources.tables import Tables


def _write(rows: DataFrame, path: str, day_col: str, key: str) -> None:
    (rows.repartitionByRange(day_col, key)
         .write.mode("errorifexists").partitionBy(day_col).parquet(path))


def rebuild_dau(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    t = Tables(spark, tables_dir)
    rows = activity.dau_backfill(t.dau_store, ingest.decode_startups(t.startup_msgs))
    _write(rows, table_path, "log_date", "mid")


def rebuild_alerts(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    events = ingest.decode_events(Tables(spark, tables_dir).event_msgs)
    rows = alerts.alert_backfill(events).withColumn("alert_date", utc_date("ts"))
    _write(rows, table_path, "alert_date", "alert_id")


def rebuild_orders(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    t = Tables(spark, tables_dir)
    _write(orders.merge_changes(t.order_store, t.change_entries), table_path, "create_date", "id")


def write_order_history(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    _write(orders.order_history(Tables(spark, tables_dir).change_entries), table_path,
           "create_date", "id")


def write_launch_sessions(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    t = Tables(spark, tables_dir)
    rows = sessions.launch_sessions(t.startup_msgs, t.event_msgs)
    _write(rows.withColumn("log_date", utc_date("ts")), table_path, "log_date", "seq")


def write_order_attribution(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    _write(catalog.order_attribution(spark, tables_dir), table_path, "create_date", "id")


def write_product_sales(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    catalog.product_sales(spark, tables_dir).write.mode("errorifexists").parquet(table_path)


JOBS = {"dau": rebuild_dau, "alerts": rebuild_alerts, "orders": rebuild_orders,
        "order_history": write_order_history, "launch_sessions": write_launch_sessions,
        "order_attribution": write_order_attribution, "product_sales": write_product_sales}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Rebuild a serving table from history.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder of raw tables")
    parser.add_argument("--table", required=True, help="output table location")
    args = parser.parse_args(argv)
    spark = build_session(f"backfill_{args.job}")
    JOBS[args.job](spark, args.input, args.table)


if __name__ == "__main__":
    main()
