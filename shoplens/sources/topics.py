"""Message topics as streams: read from Kafka or from a folder of message files.

A topic message has (seq, arrived_at, value). From Kafka, seq combines the
partition and the offset within it, and arrived_at is the broker timestamp. Order
messages are published under their order id and carry their place in the change
feed as headers, because their order across partitions is lost;
offline, topics are folders of Parquet files with those three columns, read
with the fixed schema. Publishing goes to Kafka when servers are given, else to a Parquet
folder partitioned by topic, through Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplens.schemas import CHANGE_ENTRY_SCHEMA, POST_SCHEMA, TOPIC_SCHEMA


def read_topic(spark: SparkSession, source: str, kafka_servers: str | None = None,
               max_files_per_trigger: int | None = None, file_pattern: str | None = None
               ) -> DataFrame:
    """Stream of (seq, arrived_at, value) from a Kafka topic or a folder of message files."""
    if kafka_servers:
        raw = (spark.readStream.format("kafka")
                    .option("kafka.bootstrap.servers", kafka_servers)
                    .option("subscribe", source)
                    .option("startingOffsets", "earliest").load())
        # Offsets count within a partition; the partition in the high bits
        # makes seq unique across the topic and keeps each partition's order.
        seq = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")
        return raw.select(seq.alias("seq"), F.col("timestamp").alias("arrived_at"),
                          F.col("value").cast("string").alias("value"))
    return _files(spark, source, TOPIC_SCHEMA, max_files_per_trigger, file_pattern)


def read_posts(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
               file_pattern: str | None = None) -> DataFrame:
    """Stream of posted log bodies (post_id, received_at, body) from a folder of files."""
    return _files(spark, source, POST_SCHEMA, max_files_per_trigger, file_pattern)


def read_change_entries(spark: SparkSession, source: str,
                        max_files_per_trigger: int | None = None,
                        file_pattern: str | None = None) -> DataFrame:
    """Stream of change-feed entries with their fixed nested schema."""
    return _files(spark, source, CHANGE_ENTRY_SCHEMA, max_files_per_trigger, file_pattern)


# A message's place in the change feed and the kind of change.
FEED_PLACE = {"seq": "bigint", "row_index": "int", "log_file": "string", "log_pos": "bigint",
              "op": "string"}
ORDER_MESSAGE = "seq bigint, row_index int, value string"
CHANGE_MESSAGE = ("seq bigint, row_index int, log_file string, log_pos bigint, op string, "
                  "key string, value string")


def to_kafka(messages: DataFrame) -> DataFrame:
    """Messages in the columns that Kafka takes: topic, key, value, and headers for the place."""
    headers = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
               for c in FEED_PLACE if c in messages.columns]
    key = F.col("key") if "key" in messages.columns else F.lit(None)
    columns = [F.col("topic"), key.cast("string").alias("key"), F.col("value")]
    return messages.select(*columns, *([F.array(*headers).alias("headers")] if headers else []))


def from_kafka(raw: DataFrame) -> DataFrame:
    """(key, value, <place in the feed>) of messages read from Kafka with their headers.

    Messages without a place, from an earlier writer, keep the order of their
    partition and rank below all others.
    """
    def header(name: str) -> Column:
        found = F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))
        return found["value"].cast("string").try_cast(FEED_PLACE[name])

    unplaced = F.col("offset") - F.lit(1 << 62)
    place = {c: header(c) for c in FEED_PLACE}
    place["seq"] = F.coalesce(place["seq"], unplaced)
    place["row_index"] = F.coalesce(place["row_index"], F.lit(0))
    return raw.select(F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"),
                      *[value.alias(c) for c, value in place.items()])


def read_order_topic(spark: SparkSession, source: str, kafka_servers: str | None = None,
                     schema: str = ORDER_MESSAGE) -> DataFrame:
    """Stream of the order topic's messages, or of the change topic's with `CHANGE_MESSAGE`."""
    if kafka_servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                    .option("subscribe", source).option("startingOffsets", "earliest")
                    .option("includeHeaders", "true").load())
        return from_kafka(raw).select(*[field.split()[0] for field in schema.split(", ")])
    return _files(spark, source, schema, None, None)


def _files(spark: SparkSession, source: str, schema, max_files: int | None,
           pattern: str | None) -> DataFrame:
    """Files of a folder as a stream; `pattern` keeps only matching file names."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def write_topic(messages: DataFrame, target: str, checkpoint: str,
                kafka_servers: str | None = None) -> DataStreamWriter:
    """Publish a stream with `topic` and `value` columns (others kept offline).

    With Kafka servers each message goes to the topic named in its row, under its key;
    offline the rows go to a Parquet folder partitioned by topic.
    """
    if kafka_servers:
        return (to_kafka(messages).writeStream.format("kafka")
                        .option("kafka.bootstrap.servers", kafka_servers)
                        .option("checkpointLocation", checkpoint))
    return (messages.writeStream.format("parquet").partitionBy("topic")
                    .option("checkpointLocation", checkpoint).option("path", target))


def preview_stream(stream: DataFrame, num_rows: int = 20, truncate: bool = False,
                   checkpoint: str | None = None) -> DataStreamWriter:
    """Print the first `num_rows` rows of every micro-batch on the console, for watching a job.

    The console sink collects up to `num_rows` rows of each batch to the
    driver, so it suits previews only; a checkpoint is optional, as a preview
    need not resume where it stopped.
    """
    writer = (stream.writeStream.format("console")
                    .option("numRows", str(num_rows)).option("truncate", str(truncate).lower()))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer


def trigger_kwargs(trigger: str) -> dict:
    """'available-now' processes what is there and stops; anything else is an interval."""
    if trigger == "available-now":
        return {"availableNow": True}
    return {"processingTime": trigger}
