"""Compact the order and alert tables: one current row per key, split by day.

    python -m shoplens.plans.compaction orders --table TABLE --output NEW
    python -m shoplens.plans.compaction alerts --table TABLE --output NEW

Both tables only grow: every batch appends versions, and readers keep the
newest per key. A compacted table starts over with the current rows, so one
day of it can be read by that day's partition alone. The old table stays as it
is. Rows keep their version, so orders and alerts appended to the new location
later still replace compacted ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import ALERT_TABLE_SCHEMA, ORDER_LOG_SCHEMA, ORDER_VERSION
from shoplens.session import build_session
from shoplens.sources.upsert import latest_per_key

# Per table: schema of the appended rows, key, version and partition column.
TABLES = {
    "orders": (ORDER_LOG_SCHEMA, "id", ORDER_VERSION, "create_date"),
    "alerts": (ALERT_TABLE_SCHEMA, "alert_id", ["ts"], "alert_date"),
}


def compact(spark: SparkSession, table: str, path: str, output: str) -> None:
    """Write the current rows of a table to a new location; an existing one is refused."""
    schema, key, version, day = TABLES[table]
    current = latest_per_key(spark.read.schema(schema).parquet(path), key, version)
    (current.repartitionByRange(day, key).write.mode("errorifexists")
            .partitionBy(day).parquet(output))


def read_compacted(spark: SparkSession, table: str, path: str) -> DataFrame:
    """A compacted table nothing was appended to, with its day as a partition to filter by."""
    schema, _, version, _ = TABLES[table]
    rows = spark.read.schema(schema).parquet(path)
    return rows.drop(*ORDER_VERSION) if version == ORDER_VERSION else rows


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(TABLES))
    parser.add_argument("--table", required=True)
    parser.add_argument("--output", required=True, help="a location that does not exist yet")
    args = parser.parse_args(argv)
    compact(build_session(f"compact_{args.job}"), args.job, args.table, args.output)


if __name__ == "__main__":
    main()
