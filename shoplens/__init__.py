"""shoplens: real-time shop analytics on Spark DataFrames and Structured Streaming.

The same DataFrame -> DataFrame operators serve batch backfills and streaming
jobs: app-log collection and routing, daily active devices, masked orders from
a database change feed, coupon-abuse alerts over sliding event-time windows,
and the dashboard's day and hour reports.
"""

__all__ = ["session"]
