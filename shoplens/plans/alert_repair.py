"""Batch job: repair the alert table after late events.

    python -m shoplens.plans.alert_repair --input TABLES --table ALERTS --late LATE --output NEW

Writes the events that the live job missed to a table of their own, and the alert
table with the alerts they touch worked out anew, removals included, to a new
location. Repairing the repaired table changes nothing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.time import utc_date
from shoplens.operators import ingest, late_alerts
from shoplens.schemas import ALERT_COLUMNS
from shoplens.session import build_session
from shoplens.sources.tables import Tables, read_alert_table


def repair(events: DataFrame, table_path: str, late_path: str, output: str,
           delay: int = late_alerts.DELAY_MS) -> None:
    """Repair the alerts of decoded events; existing output locations are refused."""
    events = late_alerts.with_late(events, delay)
    events.where("late").drop("late").write.mode("errorifexists").parquet(late_path)
    ids, near = late_alerts.touched_alerts(events)
    stored = read_alert_table(events.sparkSession, table_path)
    rows = late_alerts.repaired(stored, ids, near).select(*ALERT_COLUMNS)
    (rows.withColumn("alert_date", utc_date("ts")).repartitionByRange("alert_date", "alert_id")
         .write.mode("errorifexists").partitionBy("alert_date").parquet(output))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder of raw tables")
    parser.add_argument("--table", required=True, help="alert table of the live job")
    parser.add_argument("--late", required=True, help="new location for the late events")
    parser.add_argument("--output", required=True, help="new location for the repaired table")
    parser.add_argument("--delay", type=int, default=late_alerts.DELAY_MS, help="milliseconds")
    args = parser.parse_args(argv)
    spark: SparkSession = build_session("alert_repair")
    repair(ingest.decode_events(Tables(spark, args.input).event_msgs), args.table, args.late,
           args.output, args.delay)


if __name__ == "__main__":
    main()
