"""The archive of logs that is searched by member."""

import json
import os

import pytest

from shoplens.operators import ingest
from shoplens.plans import catalog, log_archive
from shoplens.sources.tables import Tables
from tests import builders as B


def parsed(lines):
    """Objects with numbers as written, but for their spelling as whole or decimal."""
    return sorted((r.log_date, json.dumps(json.loads(r.line), sort_keys=True))
                  for r in lines.collect())


def kind(value):
    for types, name in ((dict, "object"), (list, "array"), (str, "string"), (bool, "boolean"),
                        (type(None), "null")):
        if isinstance(value, types):
            return name
    return "number"


def members(value, path=""):
    for name, inner in value.items():
        below = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
        yield below, kind(inner)
        if isinstance(inner, dict):
            yield from members(inner, below)


def expected(lines):
    found = {}
    for r in lines.collect():
        for key in set(members(json.loads(r.line))):
            days = found.setdefault(key, [])
            days.append(r.log_date)
    return {(*key, len(days), min(days), max(days)) for key, days in found.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_members_and_round_trip(spark, tables_root, tmp_path, name):
    folder = os.path.join(tables_root, name)
    lines = ingest.archive_lines(Tables(spark, folder).log_posts)
    assert {tuple(r) for r in catalog.log_members(spark, folder).collect()} == expected(lines)
    log_archive.write_archive(lines, str(tmp_path / "a"))
    assert parsed(log_archive.archived_lines(spark, str(tmp_path / "a"))) == parsed(lines)


def test_deep_and_odd_members(spark, tmp_path):
    bodies = ['{"a/b": {"~": {"": {"x": [1, {"y": 2}]}}}, "n": null}', '{"n": 1e400, "b": true}',
              '{"n": 12345678901234567890123456789012345678901}', "{}"]
    lines = ingest.archive_lines(B.posts(spark, bodies))
    path = str(tmp_path / "a")
    log_archive.write_archive(lines, path)
    found = {(r.path, r.type) for r in
             log_archive.log_members(log_archive.read_archive(spark, path)).collect()}
    assert found == {("/a~1b", "object"), ("/a~1b/~0", "object"), ("/a~1b/~0/", "object"),
                     ("/a~1b/~0//x", "array"), ("/n", "null"), ("/n", "number"), ("/b", "boolean"),
                     ("/ts", "number")}
    assert parsed(log_archive.archived_lines(spark, path)) == parsed(lines)


def test_looking_up_a_member_reads_its_column_only(spark, tables_root, tmp_path):
    lines = ingest.archive_lines(Tables(spark, os.path.join(tables_root, "sf0.01")).log_posts)
    path = str(tmp_path / "a")
    log_archive.write_archive(lines.coalesce(1), path)
    found = log_archive.with_member(log_archive.read_archive(spark, path), "mid", "mid_1")
    days = found.groupBy("log_date").count()
    assert sum(r["count"] for r in days.collect()) == sum(
        json.loads(r.line).get("mid") == "mid_1" for r in lines.collect())
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<log:struct<0:string>>" in plan
