"""Secret scans: credential-like strings, told apart by who else uses them.

Candidates are found by pattern. Each candidate value is counted over the whole
corpus by distinct owners and repositories: values that many owners share are
examples copied from manuals, values that few owners hold look live. Patterns
with a telling form (an assignment, an access key, a long hexadecimal string)
are always reported; other random-looking strings only when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

# Kinds in the order in which spans with the same start are listed. The first
# pattern's group is the value; a match shorter than the least length is dropped.
ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"(AKIA[A-Z0-9]{12,})"
HEXADECIMAL = r"([0-9a-f]{32,})"
_RUN = "[A-Za-z0-9+/_=-]"
RANDOM = (rf"(?<!{_RUN})(?={_RUN}*[0-9])(?={_RUN}*[A-Z])(?={_RUN}*[a-z])({_RUN}{{24,}})")
KINDS = [("assign", ASSIGNMENT, 8), ("access", ACCESS_KEY, 16), ("hex", HEXADECIMAL, 32),
         ("random", RANDOM, 24)]
BASE_KINDS = 3

# Owners from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 5

PLACEHOLDER = "[SECRET]"


def matches(text: Column, kind: int) -> Column:
    """Spans (start, kind, end, value length, value hash) of one kind, in text order.

    Positions count code points, the end excluded. They follow from the
    lengths of the matches and of the texts between them.
    """
    _, pattern, least = KINDS[kind]
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))
    start = F.struct(F.lit(0).alias("at"),
                     F.expr("cast(array() as array<struct<start:int,kind:int,end:int,"
                            "length:int,value:bigint>>)").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["whole"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.length(piece["value"]).alias("length"),
                        F.xxhash64(piece["value"]).alias("value"))
        keep = F.length(piece["value"]) >= least
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(keep, F.concat(state["found"], F.array(span)))
                         .otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, start, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(start["found"])


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """(id, text_key, owner, spans) of every row; random-looking strings inside others are left out."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                       F.col(owner_col).cast("string").alias("owner"),
                       *[matches(text, k).alias(f"k{k}") for k in range(len(KINDS))])
    base = F.concat(*[F.col(f"k{k}") for k in range(BASE_KINDS)])
    extra = F.filter(f"k{BASE_KINDS}", lambda x: ~F.exists(
        F.col("base"), lambda b: (b["start"] <= x["start"]) & (x["end"] <= b["end"])))
    return (rows.withColumn("base", base)
                .select("id", "text_key", "owner",
                        F.sort_array(F.concat("base", extra)).alias("spans")))


def live_spans(found: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """(id, text_key, spans) with `live` and `owners` for each span, for rows that have any.

    Values are first reduced to one row per value and owner, so that a value
    found in a third of all documents costs no more than another.
    """
    each = (found.where(F.size("spans") > 0).dropDuplicates(["id", "text_key", "owner"])
                 .select("id", "text_key", "owner", F.explode("spans").alias("span")))
    use = (each.groupBy(F.col("span.value").alias("value"), "owner")
               .agg(F.count(F.lit(1)).alias("places"))
               .groupBy("value").agg(F.count(F.lit(1)).alias("owners"),
                                     F.sum("places").alias("places")))
    judged = (each.withColumn("value", F.col("span.value")).join(use, "value")
                  .select("id", "text_key", F.struct(
                      "span.start", "span.kind", "span.end", "span.length",
                      (F.col("owners") < example_owners).alias("live"), "owners", "places")
                      .alias("span")))
    return judged.groupBy("id", "text_key").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(name) for name, _, _ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """(id, secrets, live): one row per row of `docs`, repeated rows included.

    `secrets` holds the reported spans (start, kind, end, length, live, owners,
    places) by start and kind, `live` the number of those that look live. A
    NULL text is empty and has none; rows with a NULL owner count as one owner.
    """
    found = materialize(candidates(docs, id_col, text_col, owner_col))
    judged = live_spans(found, example_owners).withColumnRenamed("spans", "judged")
    same = ((F.col("f.id").eqNullSafe(F.col("j.id")))
            & (F.col("f.text_key") == F.col("j.text_key")))
    reported = F.filter(F.coalesce("judged", F.array()), lambda s:
                        (s["kind"] < BASE_KINDS) | s["live"])
    return (found.alias("f").join(judged.alias("j"), same, "left")
                 .select(F.col("f.id").alias(id_col), reported.alias("secrets"))
                 .withColumn("live", F.size(F.filter("secrets", lambda s: s["live"]))))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """`docs` with the values of live-looking secrets replaced by a placeholder.

    All rows and columns stay; texts without such secrets are unchanged.
    """
    found = materialize(candidates(docs, id_col, text_col, owner_col))
    judged = live_spans(found, example_owners).select(
        "id", "text_key", F.filter("spans", lambda s: s["live"]).alias("spans"))
    judged = judged.where(F.size("spans") > 0)
    text = F.col(f"row.`{text_col}`")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        begin = F.greatest(span["end"] - span["length"], state["at"])
        kept = F.substring(text, state["at"] + 1, begin - state["at"])
        return F.when(span["end"] <= state["at"], state).otherwise(
            F.struct(span["end"].alias("at"),
                     F.concat(state["out"], kept, F.lit(PLACEHOLDER)).alias("out")))

    clean = F.aggregate("spans", start, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = (F.col(f"row.`{id_col}`").eqNullSafe(F.col("id"))
            & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_key")))
    return rows.join(judged, same, "left").select(*[
        (F.when(F.col("spans").isNull(), text).otherwise(clean) if c == text_col
         else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
