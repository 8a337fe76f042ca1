"""Default parameters of the analytics jobs and session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Event-time handling of the product ranking.
WATERMARK_DELAY_MS = 20_000
SLIDE_MS = 60_000
WINDOW_MS = 300_000
TOP_N = 3

# Processing-time tumbling window of the unkeyed integer sum.
TUMBLE_MS = 5_000

# Activity on the live topics is published per such window.
ACTIVITY_WINDOW = "1 minute"

# A visit ends with so long a time without events.
SESSION_GAP_MS = 1_800_000

# Rows per micro-batch when late rows are estimated.
LATE_BATCH_ROWS = 1_000

# Bounded-memory first-seen detection.
BLOOM_CAPACITY = 100_000
BLOOM_FPP = 0.03

# Threshold alert.
ALERT_THRESHOLD = 100
ALERT_COUNT = 3
# Label suffix of an alert: "exceeds the given threshold".
ALERT_LABEL_SUFFIX = " 超过指定阈值 "

# Pairwise keyed average.
AVG_WINDOW = 2

# Key-value hash names of the counting jobs.
OS_COUNTS_HASH = "os-user-cnt:2021-12-01"
PROVINCE_COUNTS_HASH = "province-user-cnt:2021-12-01"
WORD_COUNTS_HASH = "wc-cnt:2021-11-01"
SENSOR_LATEST_HASH = "sensor-latest"

# Domain routing rule of the traffic partitioner: domain -> partition; others go last.
PARTITION_RULE = {"search.example": 0, "a.example": 1}
PARTITION_COUNT = 3

# Batched JDBC writes.
ETL_BATCH_ROWS = 50
LINES_BATCH_ROWS = 3
FLUSH_INTERVAL = "1 second"

STARTUP = "startup"
STOP_WORDS = ("spam",)

# Text forms the producers and consumers of the jobs expect.
# A traffic record renders as: Access{time=<time>, domain='<domain>', traffic=<traffic>}
TRAFFIC_TEXT_PARTS = ("Access{time=", ", domain='", "', traffic=", "}")
# A text line mapped next to traffic records carries this prefix.
LINE_TEXT_PREFIX = "String ===> "
# Separator between a label and its value in published messages ("word : 3").
MESSAGE_SEPARATOR = " : "

# Keys of the ETL job's properties file, and its defaults.
PROP_BROKERS = "bootstrap.servers"
PROP_TOPICS = "kafka.input.topics"
PROP_GROUP_ID = "group.id"
PROP_CHECKPOINT = "checkpoint.fs"
PROP_OFFSET_RESET = "auto.offset.reset"
DEFAULT_GROUP_ID = "test001"
DEFAULT_OFFSET_RESET = "earliest"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Jobs that must cut lineage or keep streaming state write below this folder.
    It is read from the session (``spark.checkpoint.dir``); a job never invents a
    machine-local folder on its own.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")
