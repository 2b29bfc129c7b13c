"""threatlens: endpoint-security telemetry analytics on Apache Spark.

Raw JSON events from a topic are decoded into typed raw tables, rolled up into
per-device threat summaries over tumbling, sliding, hour-to-date and
inactivity-gap windows, and queried by detection and reporting jobs.  Every
transform is a DataFrame -> DataFrame function of built-in Spark expressions,
so the same definitions serve Structured Streaming and batch backfills.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
