"""JSON column expressions, all JVM-side.

Two ways in. `with_members` reads chosen top-level members of messages in one
streaming pass (`from_json`, which skips members it does not need, such as
long nested extras); members whose JSON type matters are read as VARIANT and
checked with `schema_of_variant`. `with_parsed` builds a whole VARIANT, for
questions about any member. Both parse the text between a bracket and an end mark,
which makes sure that it is one JSON object and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Stands behind each parsed text. Parsers accept a value followed by other text, so
# that the text was read to its end only shows in the mark being read as well.
_END = "shoplens:end-of-text"


def _marked(text: str, end: str) -> Column:
    """The text and an end mark as the two elements of a JSON array."""
    return F.concat(F.lit("["), F.col(text), F.lit(f",{end}]"))


def _opens_object(text: str) -> Column:
    return F.col(text).rlike(r"^[ \t\r\n]*\{")


def with_parsed(df: DataFrame, text: str, out: str = "_v") -> DataFrame:
    """Add `out`, the text parsed once into a VARIANT, and `<out>_obj`, true for a JSON object.

    The parse is emitted through a one-element generator. Filters on values
    derived from it cannot be pushed below a generator's output, so the
    optimizer cannot inline the parse into each predicate and run it several
    times per message. A single value whose first non-blank character is an
    opening brace is an object. Of members with the same name the last counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    values = F.try_variant_get(F.try_parse_json(_marked(text, f'"{_END}"')), "$",
                               "array<variant>")
    ended = F.try_variant_get(F.get(out, F.lit(1)), "$", "string") == _END
    parsed = (df.withColumn(out, F.explode(F.array(values)))
                .withColumn(out, F.when((F.size(out) == 2) & ended, F.get(out, F.lit(0)))))
    return parsed.withColumn(f"{out}_obj", F.col(out).isNotNull() & _opens_object(text))


def with_members(df: DataFrame, text: str, typed: list[str], as_text: list[str],
                 out: str = "_m") -> DataFrame:
    """Add struct `out` with `obj` (the text is one JSON object) and `r`, the members.

    Members in `typed` come as VARIANT (so their JSON type can be checked),
    those in `as_text` as text: strings verbatim, numbers as their text,
    missing or null as NULL. As in `with_parsed`, the parse is emitted through
    a one-element generator so filters on it cannot duplicate it.
    """
    fields = [f"`{m}` variant" for m in typed] + [f"`{m}` string" for m in as_text]
    fields.append(f"`{_END}` boolean")
    values = F.from_json(_marked(text, f'{{"{_END}":true}}'),
                         f"array<struct<{', '.join(fields).replace('` ', '`:')}>>",
                         {"allowSingleQuotes": "false"})
    parsed = df.withColumn(out, F.explode(F.array(values)))
    ended = F.get(out, F.lit(1)).getField(_END)
    one = F.when((F.size(out) == 2) & ended, F.get(out, F.lit(0)))
    return parsed.withColumn(out, F.struct(
        F.coalesce(one.isNotNull() & _opens_object(text), F.lit(False)).alias("obj"), one.alias("r")))


def _path(name: str) -> str:
    # Top-level member path; names here are plain identifiers.
    return f"$.{name}"


def json_type(v: Column, name: str | None = None) -> Column:
    """The JSON type name of the value (or of a top-level member), e.g. STRING, BIGINT, OBJECT<...>.

    NULL when the member is absent; VOID when it is JSON null.
    """
    target = v if name is None else F.try_variant_get(v, _path(name), "variant")
    return F.schema_of_variant(target)


def is_string_member(v: Column, name: str) -> Column:
    return F.coalesce(json_type(v, name) == "STRING", F.lit(False))


def is_string(member: Column) -> Column:
    """True when a member read as VARIANT holds a JSON string."""
    return F.coalesce(F.schema_of_variant(member) == "STRING", F.lit(False))


def is_integer(member: Column) -> Column:
    """True when a member read as VARIANT holds a JSON integer that fits a BIGINT."""
    return F.coalesce(F.schema_of_variant(member) == "BIGINT", F.lit(False))


def member_text(v: Column, name: str) -> Column:
    """A top-level member as text: strings verbatim, numbers as their decimal text.

    Missing members and JSON null give NULL.
    """
    return F.try_variant_get(v, _path(name), "string")


def stamp_member(text: Column | str, v: Column, name: str, value: Column) -> Column:
    """JSON text of the object `v`, written as `text`, with top-level member `name` set to `value`.

    The member is put into the text, which leaves every other member as it was
    written, numbers beyond any type's range included. Where it replaces a member
    that the text does not show plainly (a list or object, or a name that occurs
    again), the object is written anew from its parsed members. The result is one line.
    """
    text = F.translate(F.col(text) if isinstance(text, str) else text, "\r\n", "  ")
    quoted = f'"{name}"'
    member = F.concat(F.lit(f"{quoted}:"), value.cast("string"))
    own = F.try_variant_get(v, _path(name), "variant")
    scalar = r'(-?[0-9][0-9.eE+-]*|"([^"\\]|\\.)*"|true|false|null)'
    plain = rf"{quoted}\s*:\s*{scalar}\s*(?=[,}}])"
    shown = ((F.regexp_count(text, F.lit(quoted)) == 1) & ~text.contains("\\u00")
             & text.rlike(plain))
    opening = F.when(text.rlike(r"^\s*\{\s*\}"), F.concat(F.lit("{"), member)).otherwise(
        F.concat(F.lit("{"), member, F.lit(",")))
    members = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(members, lambda k, _: k != F.lit(name))
    added = F.create_map(F.lit(name), value.cast("variant"))
    return (F.when(own.isNull(), F.concat(opening, F.regexp_replace(text, r"^\s*\{", "")))
             .when(shown, F.regexp_replace(text, F.lit(plain), member))
             .otherwise(F.to_json(F.map_concat(kept, added))))
