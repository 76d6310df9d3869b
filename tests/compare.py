"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import json
import os

import duckdb

RAW_TABLES = ["log_posts", "startup_msgs", "event_msgs", "change_entries", "dau_store",
              "order_store"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns: list[str], json_columns: list[str] = ()) -> list[tuple]:
    idx = [columns.index(c) for c in json_columns]
    out = []
    for row in rows:
        values = list(row)
        for i in idx:
            if values[i] is not None:
                values[i] = json.dumps(json.loads(values[i]), sort_keys=True)
        out.append(tuple(_norm(x) for x in values))
    return sorted(out, key=repr)
