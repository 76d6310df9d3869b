"""Log collection and topic decoding.

The collector stamps each posted log with its receive time, archives it and
routes it to the launch or the event topic. The jobs downstream decode topic
messages into typed launch and event rows; messages that cannot be decoded go
to a rejects DataFrame with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.functions.time import epoch_ms, has_date, utc_date
from shoplens.schemas import EVENT_FIELDS, LAUNCH_FIELDS

# Topic names of the collector's routing.
STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"
# The collector's routing rule: a case-sensitive search for this text.
EVENT_MARKER = "event"


# ---------------------------------------------------------------- collector

def _parsed_posts(posts: DataFrame) -> DataFrame:
    return J.with_parsed(posts, "body")


def stamp_logs(posts: DataFrame) -> DataFrame:
    """(post_id, value): each JSON-object body with `ts` set to the receive time in epoch ms."""
    parsed = _parsed_posts(posts)
    return (parsed.where(F.col("_v_obj"))
                  .select("post_id",
                          J.stamp_member("body", F.col("_v"), "ts", epoch_ms("received_at")).alias("value")))


def post_rejects(posts: DataFrame) -> DataFrame:
    """(post_id, reason, body) of bodies that are not JSON objects: 'empty' or 'malformed'."""
    parsed = _parsed_posts(posts)
    reason = (F.when(F.coalesce(F.col("body"), F.lit("")).rlike(r"^\s*\z"), F.lit("empty"))
               .otherwise(F.lit("malformed")))
    return (parsed.where(~F.col("_v_obj"))
                  .select("post_id", reason.alias("reason"), "body"))


def checked_posts(posts: DataFrame) -> DataFrame:
    """(rejected): for every post whether the collector refuses it."""
    return _parsed_posts(posts).select((~F.col("_v_obj")).alias("rejected"))


def checked_messages(msgs: DataFrame) -> DataFrame:
    """(rejected): for every topic message whether the decoders drop it."""
    return _parsed_messages(msgs).select(F.col("_reason").isNotNull().alias("rejected"))


def topic_by_text(text: Column) -> Column:
    """The collector's rule: the event topic when the text contains 'event' (case-sensitive)."""
    return F.when(text.contains(EVENT_MARKER), F.lit(EVENT_TOPIC)).otherwise(F.lit(STARTUP_TOPIC))


def topic_by_type(v: Column) -> Column:
    """Routing on the declared top-level logType: exactly 'event' goes to the event topic."""
    declared = F.when(J.is_string_member(v, "logType"), J.member_text(v, "logType"))
    return (F.when(declared == F.lit("event"), F.lit(EVENT_TOPIC))
             .otherwise(F.lit(STARTUP_TOPIC)))


def route_logs(posts: DataFrame, by: str = "text") -> DataFrame:
    """(post_id, topic) for each accepted post; `by` is 'text' (the default rule) or 'type'."""
    parsed = _parsed_posts(posts).where(F.col("_v_obj"))
    if by == "text":
        topic = topic_by_text(F.col("body"))
    elif by == "type":
        topic = topic_by_type(F.col("_v"))
    else:
        raise ValueError(f"unknown routing {by!r}; use 'text' or 'type'")
    return parsed.select("post_id", topic.alias("topic"))


def collect_logs(posts: DataFrame, by: str = "text") -> DataFrame:
    """The collector's output: (post_id, received_at, log_date, topic, value) per accepted post.

    `log_date` is the UTC day the post was received, which names its archive folder.
    """
    parsed = _parsed_posts(posts).where(F.col("_v_obj"))
    topic = topic_by_text(F.col("body")) if by == "text" else topic_by_type(F.col("_v"))
    received_ms = epoch_ms("received_at")
    return parsed.select(
        "post_id", "received_at",
        utc_date(received_ms).alias("log_date"),
        topic.alias("topic"),
        J.stamp_member("body", F.col("_v"), "ts", received_ms).alias("value"),
    )


def archive_lines(posts: DataFrame) -> DataFrame:
    """(log_date, post_id, line): the stamped logs as archive lines, by UTC receive day."""
    return collect_logs(posts).select("log_date", "post_id", F.col("value").alias("line"))


# ---------------------------------------------------------------- topics

def _parsed_messages(msgs: DataFrame, fields: list[tuple[str, str]] = ()) -> DataFrame:
    """Messages with `_m` (object flag and members) and `_reason` (NULL when decodable)."""
    others = [m for m, _ in fields if m not in ("mid", "ts")]
    parsed = J.with_members(msgs, "value", ["mid", "ts"], others)
    return parsed.withColumn(
        "_reason",
        F.when(~F.col("_m.obj"), F.lit("malformed"))
         .when(~J.is_string(F.col("_m.r.mid")), F.lit("no_mid"))
         .when(~J.is_integer(F.col("_m.r.ts")), F.lit("no_ts")))


def _decode(msgs: DataFrame, fields: list[tuple[str, str]], keep: tuple[str, ...]) -> DataFrame:
    parsed = _parsed_messages(msgs, fields).where(F.col("_reason").isNull())
    cols = [F.col("seq")]
    for member, column in fields:
        value = F.col(f"_m.r.{member}")
        cols.append((value.cast("string") if member == "mid" else value).alias(column))
    cols.append(F.col("_m.r.ts").cast("bigint").alias("ts"))
    return parsed.select(*cols, *keep)


def decode_startups(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed launch rows: messages that are objects with a string mid and an integer ts.

    `keep` names further columns of the messages to pass on.
    """
    return _decode(msgs, LAUNCH_FIELDS, keep)


def decode_events(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed event rows: as launches, with the event members."""
    return _decode(msgs, EVENT_FIELDS, keep)


def message_rejects(msgs: DataFrame, source: str) -> DataFrame:
    """(source, seq, reason, value) of messages the decoders drop: malformed, no_mid or no_ts."""
    return (_parsed_messages(msgs).where(F.col("_reason").isNotNull())
            .select(F.lit(source).alias("source"), "seq", F.col("_reason").alias("reason"), "value"))


def stream_rejects(msgs: DataFrame, source: str) -> DataFrame:
    """Messages a streaming job leaves out: those not decoded, and 'no_date' for impossible times."""
    seen = F.when(~has_date(F.col("_m.r.ts").try_cast("bigint")), F.lit("no_date"))
    return (_parsed_messages(msgs).withColumn("_reason", F.coalesce("_reason", seen))
            .where(F.col("_reason").isNotNull())
            .select(F.lit(source).alias("source"), "seq", F.col("_reason").alias("reason"), "value"))


def topic_rejects(startup_msgs: DataFrame, event_msgs: DataFrame) -> DataFrame:
    """Rejected messages of both topics."""
    return (message_rejects(startup_msgs, "startup_msgs")
            .unionByName(message_rejects(event_msgs, "event_msgs")))


def dedupe_messages(msgs: DataFrame, source: str) -> DataFrame:
    """One row per group of byte-identical values: lowest seq, its arrival, and the group size.

    Values are grouped on their SHA-256 digest and length rather than the full
    text, so the shuffle moves 40 bytes per message instead of the message; the
    aggregate is partial (map-side), so a value repeated many times never
    gathers its copies in one task.
    """
    digest = F.unhex(F.sha2(F.col("value"), 256))
    return (msgs.groupBy(digest.alias("_digest"), F.octet_length("value").alias("_len"))
                .agg(F.min_by(F.struct("seq", "arrived_at"), F.col("seq")).alias("first"),
                     F.count(F.lit(1)).alias("copies"))
                .select(F.lit(source).alias("source"), F.col("first.seq").alias("seq"),
                        "copies", F.col("first.arrived_at").alias("arrived_at")))


def dedupe_topic_messages(startup_msgs: DataFrame, event_msgs: DataFrame) -> DataFrame:
    return (dedupe_messages(startup_msgs, "startup_msgs")
            .unionByName(dedupe_messages(event_msgs, "event_msgs")))


def with_text_key(msgs: DataFrame) -> DataFrame:
    """Messages with `text_key`, equal for identical texts: their SHA-256 digest and length."""
    return msgs.withColumn("text_key", F.struct(F.unhex(F.sha2("value", 256)).alias("digest"),
                                                F.octet_length("value").alias("length")))


def first_copies(rows: DataFrame) -> DataFrame:
    """Decoded rows with `text_key`, reduced to the lowest seq of each identical message."""
    kept = [c for c in rows.columns if c != "text_key"]
    return (rows.groupBy("text_key").agg(F.min_by(F.struct(*kept), "seq").alias("first"))
                .select("first.*"))
