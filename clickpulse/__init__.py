"""clickpulse: clickstream analytics as Spark DataFrame and Structured Streaming jobs.

The package parses and cleans app event logs, enriches them with IP location,
counts new and returning activity, detects first-seen devices, ranks products
over sliding event-time windows, raises threshold alerts, and delivers results
to files, databases, message topics and key-value stores.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
public API, so the same logical plan runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
