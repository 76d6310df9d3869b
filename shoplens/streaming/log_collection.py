"""Streaming job: the log collector. Stamp, archive by day, and route to topics.

Posted bodies that are JSON objects get `ts` set to the receive time; each
stamped log is archived as one text line under its UTC receive day and
published to the launch or the event topic; other bodies are kept with a
reason. Three queries share the source, each with its own checkpoint and an
exactly-once sink (Spark's file sinks, or Kafka for the topics), so a stop
and restart neither loses nor repeats a post.

    python -m shoplens.streaming.log_collection --input IN --archive A --topics T --checkpoint CP
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import ingest
from shoplens.session import build_session
from shoplens.sources.counts import Counter
from shoplens.sources.topics import read_posts, trigger_kwargs, write_topic
from shoplens.streaming.running import run_to_end


def write_archive(lines: DataFrame, path: str, checkpoint: str | None = None,
                  trigger: str = "5 seconds"):
    """Archive (log_date, line) rows as text files under log_date=<day> folders.

    A batch DataFrame is written directly; a stream through the file sink.
    """
    text = lines.select(F.col("line").alias("value"), "log_date")
    if not lines.isStreaming:
        text.write.mode("append").partitionBy("log_date").text(path)
        return None
    return (text.writeStream.format("text").partitionBy("log_date")
                .option("path", path).option("checkpointLocation", checkpoint)
                .trigger(**trigger_kwargs(trigger)).start())


def start(spark: SparkSession, source: str, archive_path: str, topics_path: str,
          rejects_path: str, checkpoint: str, trigger: str = "5 seconds",
          kafka_servers: str | None = None, routing: str = "text",
          max_files_per_trigger: int | None = None,
          file_pattern: str | None = None, counts_path: str | None = None
          ) -> list[StreamingQuery]:
    posts = read_posts(spark, source, max_files_per_trigger, file_pattern)
    collected = ingest.collect_logs(posts, by=routing)
    cp = checkpoint.rstrip("/")
    archive = write_archive(collected.select("log_date", F.col("value").alias("line")),
                            archive_path, f"{cp}/archive", trigger)
    topics = (write_topic(collected, topics_path, f"{cp}/topics", kafka_servers)
              .trigger(**trigger_kwargs(trigger)).queryName("log_topics").start())
    rejects = (ingest.post_rejects(posts).writeStream.format("parquet")
               .option("path", rejects_path).option("checkpointLocation", f"{cp}/rejects")
               .trigger(**trigger_kwargs(trigger)).queryName("log_rejects").start())
    queries = [archive, topics, rejects]
    if counts_path:
        counter = Counter(counts_path, "log_collection", checkpoint)
        queries.append(counter.start(ingest.checked_posts(posts), trigger))
    return queries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder of posted bodies")
    parser.add_argument("--archive", required=True)
    parser.add_argument("--topics", required=True, help="topic folder (unused with --kafka)")
    parser.add_argument("--rejects", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--counts", help="table of rows read and rejected per batch")
    parser.add_argument("--kafka")
    parser.add_argument("--routing", choices=["text", "type"], default="text")
    parser.add_argument("--trigger", default="5 seconds")
    args = parser.parse_args(argv)
    spark = build_session("log_collection")
    run_to_end(start(spark, args.input, args.archive, args.topics, args.rejects, args.checkpoint,
                     args.trigger, args.kafka, args.routing, counts_path=args.counts))


if __name__ == "__main__":
    main()
