"""Counts of what the streaming jobs read and reject, stored for every batch.

A table of counts has one row per job, checkpoint and batch. A batch that runs
again adds the same row, which counts once, so that totals hold over restarts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.topics import trigger_kwargs
from shoplens.sources.upsert import path_exists

COUNTS = ("job string, checkpoint string, batch bigint, read_rows bigint, rejected_rows bigint, "
          "accepted_rows bigint")


class Counter(NamedTuple):
    """Where a job stores its counts. The checkpoint tells runs of the same job apart."""

    path: str
    job: str
    checkpoint: str

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the counts of a batch of rows with a boolean column `rejected`."""
        sums = rows.agg(F.count(F.lit(1)).alias("read_rows"),
                        F.count_if("rejected").alias("rejected_rows"))
        (sums.select(F.lit(self.job).alias("job"), F.lit(self.checkpoint).alias("checkpoint"),
                     F.lit(batch_id).cast("bigint").alias("batch"), "read_rows", "rejected_rows",
                     (F.col("read_rows") - F.col("rejected_rows")).alias("accepted_rows"))
             .coalesce(1).write.mode("append").parquet(self.path))

    def start(self, rows: DataFrame, trigger: str) -> StreamingQuery:
        """Count a stream in a query of its own, for jobs that do not see whole batches."""
        return (rows.writeStream.foreachBatch(self.add)
                    .option("checkpointLocation", f"{self.checkpoint.rstrip('/')}/counts")
                    .trigger(**trigger_kwargs(trigger)).queryName(f"{self.job}_counts").start())


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts of every batch, each once; none before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(path).distinct()


def job_totals(counts: DataFrame) -> DataFrame:
    """(job, read_rows, rejected_rows, accepted_rows) over all batches."""
    names = ("read_rows", "rejected_rows", "accepted_rows")
    return counts.groupBy("job").agg(*[F.sum(c).alias(c) for c in names])
