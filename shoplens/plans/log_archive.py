"""Archive of stamped logs that can be searched by member, and a list of what apps send.

    python -m shoplens.plans.log_archive --input TABLES --archive NEW --members NEW

Next to the plain text archive, logs are kept as VARIANT, which Spark splits into a
column per frequent member when it writes Parquet. Looking up one member reads that
member's column and skips files that do not hold the value. Unknown and nested
members stay in the same rows, so every archived log can be read back as it was.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ingest
from shoplens.session import build_session, materialize
from shoplens.sources.tables import Tables

ARCHIVE = "log variant, line string, log_date string"
# Numbers that VARIANT may round: over 38 digits, or with an exponent.
_ROUNDED = r"[0-9.]{38,}|[0-9][eE][+-]?[0-9]"


def write_archive(lines: DataFrame, path: str) -> None:
    """Store (log_date, line) rows by day; a location that exists is added to.

    Lines with numbers beyond what VARIANT keeps exactly are stored as text as well.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    (lines.select(F.parse_json("line").alias("log"),
                  F.when(F.col("line").rlike(_ROUNDED), F.col("line")).alias("line"), "log_date")
          .write.mode("append").partitionBy("log_date").parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(log, line, log_date) of the archived logs; `line` is NULL where `log` says it all."""
    return spark.read.schema(ARCHIVE).parquet(path)


def archived_lines(spark: SparkSession, path: str) -> DataFrame:
    """(log_date, line): every archived log as JSON text."""
    return read_archive(spark, path).select("log_date",
                                            F.coalesce("line", F.to_json("log")).alias("line"))


def with_member(logs: DataFrame, member: str, value: str) -> DataFrame:
    """Archived logs whose top-level member holds a text."""
    return logs.where(F.variant_get("log", f"$.{member}", "string") == F.lit(value))


def _type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(kind == "VOID", "null")
             .when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind))
             .otherwise("number"))


def log_members(logs: DataFrame) -> DataFrame:
    """(path, type, logs, first_day, last_day) of every member, nested ones included.

    `path` names the members from the outermost inwards, each after a slash, with ~
    and / inside a name written as ~0 and ~1. Lists are not entered. One pass per
    depth, each over the objects found in the one before.
    """
    objects = logs.select("log_date", F.lit("").alias("path"), F.col("log").alias("value"))
    found = []
    while True:
        name = F.replace(F.replace("name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        members = (objects.select("log_date", "path", F.explode(
            F.try_variant_get("value", "$", "map<string,variant>")).alias("name", "value"))
                          .select("log_date", F.concat("path", F.lit("/"), name).alias("path"),
                                  "value", _type(F.col("value")).alias("type")))
        found.append(members.groupBy("path", "type").agg(
            F.count(F.lit(1)).alias("logs"), F.min("log_date").alias("first_day"),
            F.max("log_date").alias("last_day")))
        objects = materialize(members.where("type = 'object'").drop("type"))
        if objects.isEmpty():
            return reduce(DataFrame.union, found)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder of raw tables")
    parser.add_argument("--archive", required=True)
    parser.add_argument("--members", required=True, help="new location for the list of members")
    args = parser.parse_args(argv)
    spark = build_session("log_archive")
    write_archive(ingest.archive_lines(Tables(spark, args.input).log_posts), args.archive)
    (log_members(read_archive(spark, args.archive)).coalesce(1)
     .write.mode("errorifexists").parquet(args.members))


if __name__ == "__main__":
    main()
