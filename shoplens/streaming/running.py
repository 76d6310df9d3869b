"""Waiting for the queries of a streaming job's command line."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def run_to_end(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query has finished its input.

    Queries with an interval never finish. When one query fails, the others
    are stopped and its error is raised, so that a job does not go on in part.
    """
    try:
        while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
            time.sleep(poll_seconds)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            q.stop()
