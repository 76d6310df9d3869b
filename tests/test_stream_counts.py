"""Counts that the streaming jobs store for every batch."""

import os

import pytest

from shoplens.operators import ingest, orders
from shoplens.plans import catalog, stream_runs
from shoplens.sources.counts import job_totals, read_counts
from shoplens.sources.tables import Tables
from shoplens.streaming import dau_stream
from tests import builders as B


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_totals_equal_the_tables(spark, tables_root, name):
    folder = os.path.join(tables_root, name)
    t = Tables(spark, folder)
    feed = orders.feed_orders(t.change_entries)
    rejected = catalog.topic_rejects(spark, folder).groupBy("source").count().collect()
    rejected = {r.source: r["count"] for r in rejected}
    read = {"log_collection": (t.log_posts.count(), catalog.post_rejects(spark, folder).count()),
            "dau_stream": (t.startup_msgs.count(), rejected.get("startup_msgs", 0)),
            "coupon_alert_stream": (t.event_msgs.count(), rejected.get("event_msgs", 0)),
            "order_stream": (feed.count(), orders.order_rejects(feed).count())}
    rows = {r.job: tuple(r)[1:] for r in stream_runs.stream_counts(spark, folder).collect()}
    assert {job: r[:3] for job, r in rows.items()} == {
        job: (n, bad, n - bad) for job, (n, bad) in read.items()}
    assert rows["log_collection"][3] == ingest.stamp_logs(t.log_posts).count()
    assert rows["order_stream"][3] == orders.accepted(feed).select("id").distinct().count()
    assert rows["dau_stream"][3] > 0


def test_restarts_and_repeated_batches_change_no_total(spark, tmp_path):
    source, table, counts = (str(tmp_path / n) for n in ("in", "dau", "counts"))
    for seq, texts in enumerate([[B.launch_json("m1", "u", B.BASE_MS), "x"], ["y"]]):
        B.topic(spark, texts, 10 * seq).coalesce(1).write.mode("append").parquet(source)
        query = dau_stream.start(spark, source, table, str(tmp_path / "cp"), trigger="available-now",
                                 counts_path=counts)
        query.awaitTermination()
        assert query.exception() is None
    again = read_counts(spark, counts)
    spark.createDataFrame(again.collect(), again.schema).write.mode("append").parquet(counts)
    rows = read_counts(spark, counts).orderBy("batch").collect()
    assert [(r.read_rows, r.rejected_rows) for r in rows] == [(2, 1), (1, 1)]
    assert [tuple(r) for r in job_totals(read_counts(spark, counts)).collect()] == [
        ("dau_stream", 3, 2, 1)]
    assert read_counts(spark, str(tmp_path / "none")).isEmpty()
