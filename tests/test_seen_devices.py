"""The stored devices of a day as the seen set of the active-device job."""

import pytest
from pyspark.sql import functions as F

from shoplens.schemas import DAU_COLUMNS
from shoplens.sources.tables import read_dau_table, stored_device_days, write_dau_table
from shoplens.streaming import dau_stream
from tests import builders as B

DAY = "2026-03-02"


def store(spark, path, count):
    rows = spark.range(count).select(
        F.concat(F.lit("mid_"), "id").alias("mid"), F.lit(DAY).alias("log_date"),
        F.lit("08").alias("log_hour"), F.lit(B.BASE_MS).alias("ts"))
    missing = [F.lit(None).cast("string").alias(c) for c in DAU_COLUMNS if c not in rows.columns]
    write_dau_table(rows.select("*", *missing).repartitionByRange(4, "log_date", "mid"), path)


def rows_read(df):
    """Rows that the scan of an executed query passed on."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()


def test_a_lookup_reads_as_much_with_ten_times_the_devices(spark, tmp_path):
    devices = [f"mid_{i}" for i in range(0, 5000, 1000)] + ["new"]
    read = []
    for count in (20_000, 200_000):
        path = str(tmp_path / str(count))
        store(spark, path, count)
        seen = stored_device_days(read_dau_table(spark, path), [DAY], devices)
        assert {r.mid for r in seen.collect()} == set(devices[:-1])
        read.append(rows_read(seen))
    assert read[1] <= 1.5 * read[0] and read[1] <= 1000 * len(devices)


@pytest.mark.parametrize("count", [300, 9000])
def test_long_lists_of_devices_are_found(spark, tmp_path, count):
    path = str(tmp_path / "dau")
    store(spark, path, 20_000)
    devices = [f"mid_{i}" for i in range(15_000, 15_000 + count)]
    seen = stored_device_days(read_dau_table(spark, path), [DAY], devices)
    assert seen.count() == min(count, 5000)


def test_large_and_small_batches_append_the_same_devices(spark, tmp_path, monkeypatch):
    launches = [B.launch_json(f"mid_{i}", "u", B.BASE_MS + i) for i in range(95, 105)]
    found = []
    for limit in (10_000, 3):
        monkeypatch.setattr(dau_stream, "LOOKUP_DEVICES", limit)
        path = str(tmp_path / str(limit))
        store(spark, path, 100)
        for _ in range(2):
            dau_stream.process_batch(B.topic(spark, launches), 0, path, path + "_rejects")
        found.append(sorted(r.mid for r in read_dau_table(spark, path).collect()))
    assert found[0] == found[1] == sorted(f"mid_{i}" for i in range(105))
