"""Every named batch query against its DuckDB reference SQL, on small and odd tables."""

import os

import pytest

from shoplens.plans import catalog
from shoplens.plans.reference_sql import JSON_COLUMNS, _BY_NAME, reference_sql
from shoplens.plans import stream_runs
from tests.compare import duck, normalized

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, tables_root):
    return os.path.join(tables_root, request.param)


STREAM_RUNS = ["dau_stream", "order_stream", "seen_devices", "log_collection", "archive_logs",
               "change_feed_relay", "coupon_alert_stream"]
BATCH = sorted(set(_BY_NAME) - set(STREAM_RUNS))


@pytest.mark.parametrize("name", BATCH + STREAM_RUNS)
def test_matches_reference(spark, folder, name):
    module = stream_runs if name in STREAM_RUNS else catalog
    df = getattr(module, name)(spark, folder)
    res = duck(folder).sql(reference_sql(name))
    assert df.columns == res.columns
    json_cols = JSON_COLUMNS.get(name, [])
    got = normalized(df.collect(), df.columns, json_cols)
    want = normalized(res.fetchall(), res.columns, json_cols)
    assert got == want
