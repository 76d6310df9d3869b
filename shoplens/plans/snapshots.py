"""Snapshots of the order and alert tables, so that one day can be read while jobs write.

    python -m shoplens.plans.snapshots orders --table TABLE

Both tables only grow, and an order's newest row may lie on another day than its
older ones, so a day's current rows depend on the whole history. A snapshot merges
the history once: it holds a compacted base, split by day, and the names of the
files that went into it. A day is then read from that day's part of the base and
from the files added since. Snapshots lie beside the table's own files, which stay
as they are; the next snapshot merges the last one's base with the added files only.
Taken at each day's close, they also keep the table readable as it stood then.
"""

from __future__ import annotations

import argparse
import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.compaction import TABLES
from shoplens.session import build_session
from shoplens.sources.tables import day_filter
from shoplens.sources.upsert import latest_per_key, path_exists

# Spark skips names with a leading underscore when it reads the table itself.
FOLDER = "_snapshots"


def _names(path: str) -> str:
    return os.path.join(path, FOLDER, "files")


def _base(path: str, number: int) -> str:
    return os.path.join(path, FOLDER, f"base-{number}")


def _rows(spark: SparkSession, table: str, path: str, files: list[str] | None = None
          ) -> DataFrame:
    """The rows written to a table, or those of some of its files."""
    reader = spark.read.schema(TABLES[table][0]).option("basePath", path)
    return reader.parquet(*files) if files is not None else reader.parquet(path)


def _files(spark: SparkSession, table: str, path: str) -> list[str]:
    return [unquote(f) for f in _rows(spark, table, path).inputFiles()]


def snapshots(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished snapshots, oldest first."""
    if not path_exists(spark, _names(path)):
        return []
    return sorted(r["number"] for r in _manifest(spark, path).select("number").distinct()
                  .collect())


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("file string, newest string, number int").parquet(_names(path))


def take_snapshot(spark: SparkSession, table: str, path: str) -> int:
    """Merge the last snapshot with the rows added since, and return the new one's number.

    Rows written meanwhile are not part of it. A snapshot counts once its list of
    files is written, which is done last; a run that fails leaves the former one
    in force, and its unfinished base is not used again.
    """
    _, key, version, day = TABLES[table]
    files = _files(spark, table, path)
    number = max([0, *snapshots(spark, path)])
    added = files
    rows = None
    if number:
        rows = read_snapshot(spark, table, path, number)
        merged = _merged_files(spark, path, number)
        added = [f for f in files if f not in merged]
    if added or rows is None:
        new = _rows(spark, table, path, added)
        rows = new if rows is None else rows.unionByName(new)
    number += 1
    while path_exists(spark, _base(path, number)):
        number += 1
    (latest_per_key(rows, key, version).repartitionByRange(day, key)
     .write.mode("error").partitionBy(day).parquet(_base(path, number)))
    newest = (read_snapshot(spark, table, path, number)
              .agg(F.to_json(F.max(F.struct(*version))).alias("newest")).first()["newest"])
    names = spark.createDataFrame([(f, newest) for f in files], "file string, newest string")
    (names.withColumn("number", F.lit(number)).coalesce(1)
     .write.mode("append").partitionBy("number").parquet(_names(path)))
    return number


def _merged_files(spark: SparkSession, path: str, number: int) -> set[str]:
    return {r["file"] for r in _manifest(spark, path).where(F.col("number") == number).collect()}


def read_snapshot(spark: SparkSession, table: str, path: str, number: int) -> DataFrame:
    """The current rows as they stood when a snapshot was taken, with their versions."""
    return spark.read.schema(TABLES[table][0]).parquet(_base(path, number))


def read_day(spark: SparkSession, table: str, path: str, date: str) -> DataFrame:
    """The current rows of one day, equal to the full table's, with their versions.

    Reads that day of the last snapshot's base and the files added since. An added
    row older than the snapshot, as a replayed batch writes, may have a newer rival
    on another day; only then are its rivals looked up in the whole base.
    """
    _, key, version, day = TABLES[table]
    taken = snapshots(spark, path)
    if not taken:
        return latest_per_key(_rows(spark, table, path), key, version).where(day_filter(day, date))
    base = read_snapshot(spark, table, path, taken[-1])
    rows = base.where(day_filter(day, date))
    merged = _merged_files(spark, path, taken[-1])
    added = [f for f in _files(spark, table, path) if f not in merged]
    if not added:
        return rows
    new = _rows(spark, table, path, added)
    newest = _manifest(spark, path).where(F.col("number") == taken[-1]).first()["newest"]
    kind = new.select(F.struct(*version).alias("v")).schema["v"].dataType
    old = new.where(~(F.struct(*version) > F.from_json(F.lit(newest), kind)))
    if newest is not None and not old.isEmpty():
        rows = rows.unionByName(base.join(old.select(key).distinct(), key, "left_semi"))
    return latest_per_key(rows.unionByName(new), key, version).where(day_filter(day, date))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("table_kind", choices=sorted(TABLES))
    parser.add_argument("--table", required=True, help="location that the jobs write to")
    args = parser.parse_args(argv)
    print(take_snapshot(build_session("snapshots"), args.table_kind, args.table))


if __name__ == "__main__":
    main()
