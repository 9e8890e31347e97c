"""Request telemetry analytics on Spark.

Landed request packets (protocol-buffer datagrams from application and web
servers) are decoded into typed request rows with nested tags and timers,
stored as month-partitioned Parquet, rolled up into per-minute and daily tag
reports, exported as bulk-insert JSON lines or labelled log streams, and
queried by a set of dashboard jobs.  Everything is expressed with DataFrames,
Spark SQL and Structured Streaming so that the same code runs on a laptop and
on a large cluster.
"""

__all__ = ["schemas", "session"]
