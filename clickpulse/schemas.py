"""Fixed schemas of the records the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("name", T.StringType())]
)

# JSON payload of an app event as producers send it.  Numbers are read as text so
# that quoted digits ("nu":"1") can be accepted and anything else rejected.
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("deviceType", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("net", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("nu", T.StringType()),
        T.StructField("nu2", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product", PRODUCT),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Typed app event columns in output order (after renaming deviceType).
EVENT_COLUMNS = [
    "device", "device_type", "os", "event", "net", "channel", "uid",
    "nu", "nu2", "ip", "time", "version", "province", "city",
]

# Columns of the analytics table the ETL job loads.
ETL_COLUMNS = [
    "id", "device", "device_type", "os", "event", "net", "channel", "uid",
    "nu", "nu2", "ip", "time", "version", "province", "city", "date", "hour", "written_ms",
]

_ETL_TYPES = {"nu": T.IntegerType(), "nu2": T.IntegerType(), "time": T.LongType(), "written_ms": T.LongType()}

# Schema of the analytics table; date and hour stay zero-padded text when read from partition folders.
ETL_TABLE = T.StructType([T.StructField(c, _ETL_TYPES.get(c, T.StringType())) for c in ETL_COLUMNS])
