"""DuckDB statements of the message jobs, built on one shared parse of the JSON values."""

from __future__ import annotations


def _number_ok(key: str, sql_type: str) -> str:
    t = f"json_type(value, '$.{key}')"
    text = f"json_extract_string(value, '$.{key}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL'"
        f" OR ({t} IN ('UBIGINT', 'BIGINT') AND TRY_CAST({text} AS {sql_type}) IS NOT NULL)"
        f" OR ({t} = 'VARCHAR' AND regexp_full_match({text}, '[0-9]+') AND TRY_CAST({text} AS {sql_type}) IS NOT NULL))"
    )


def _number(key: str, sql_type: str) -> str:
    return f"coalesce(TRY_CAST(json_extract_string(j, '$.{key}') AS {sql_type}), 0) AS {key}"


# Parse rule: one JSON object; nu, nu2, time integers or digit strings (0 when absent or null);
# product an object or absent/null.
PARSES = (
    "CASE WHEN coalesce(json_valid(value), false) THEN ("
    "json_type(value) = 'OBJECT'"
    f" AND {_number_ok('nu', 'INTEGER')} AND {_number_ok('nu2', 'INTEGER')} AND {_number_ok('time', 'BIGINT')}"
    " AND coalesce(json_type(value, '$.product'), 'NULL') IN ('NULL', 'OBJECT')"
    ") ELSE false END"
)

_FIELDS = ",\n       ".join(
    [f"json_extract_string(j, '$.{k}') AS {k}" for k in ("device",)]
    + ["json_extract_string(j, '$.deviceType') AS device_type"]
    + [f"json_extract_string(j, '$.{k}') AS {k}" for k in ("os", "event", "net", "channel", "uid")]
    + [_number("nu", "INTEGER"), _number("nu2", "INTEGER"), "json_extract_string(j, '$.ip') AS ip",
       _number("time", "BIGINT")]
    + [f"json_extract_string(j, '$.{k}') AS {k}" for k in ("version", "province", "city")]
    + ["json_extract_string(j, '$.product.category') AS category",
       "json_extract_string(j, '$.product.name') AS product"]
)

# Only values that parse reach the field extraction (j is null otherwise).
PARSED_MESSAGES = f"""
SELECT topic, partition, "offset", record_ts,
       {_FIELDS}
FROM (SELECT *, CASE WHEN {PARSES} THEN value END AS j FROM app_messages)
WHERE j IS NOT NULL
"""

RESOLVED_LOOKUPS = """
SELECT ip,
       status IS NOT NULL AS matched,
       CASE WHEN status IS NULL THEN NULL
            WHEN status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                 THEN json_extract_string(body, '$.province')
            ELSE '' END AS province,
       CASE WHEN status IS NULL THEN NULL
            WHEN status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                 THEN json_extract_string(body, '$.city')
            ELSE '' END AS city
FROM ip_lookups
"""

TOPIC_VALUES = """
SELECT topic, partition, "offset", value FROM app_messages WHERE topic IN ('app_log', 'app_log_backfill')
"""

RECORD_IDS = """
SELECT topic || '_' || partition || '_' || "offset" AS id, value FROM app_messages
"""

PARSED_EVENTS = f"""
SELECT topic, partition, "offset", device, device_type, os, event, net, channel, uid, nu, nu2, ip, time,
       version, province, city, category, product
FROM ({PARSED_MESSAGES})
"""

REJECTED_MESSAGES = f"""
SELECT topic, partition, "offset", value AS raw FROM app_messages WHERE NOT ({PARSES})
"""

LATEST_RECORD_PER_ID = """
SELECT id, value, record_ts FROM (
  SELECT topic || '_' || partition || '_' || "offset" AS id, value, record_ts,
         row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY record_ts DESC) AS rn
  FROM app_messages)
WHERE rn = 1
"""

OS_STARTUP_COUNTS = f"""
SELECT 'os-user-cnt:2021-12-01' AS hash_key, coalesce(os, 'null') || '_' || nu AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM ({PARSED_MESSAGES}) WHERE event = 'startup'
GROUP BY os, nu
"""

NEW_FLAG_COUNTS = f"""
SELECT nu, count(*) AS cnt FROM ({PARSED_MESSAGES}) WHERE event = 'startup' GROUP BY nu
"""

PROVINCE_STARTUP_COUNTS = f"""
WITH e AS ({PARSED_MESSAGES}), r AS ({RESOLVED_LOOKUPS}),
located AS (
  SELECT CASE WHEN coalesce(r.matched, false) THEN r.province ELSE e.province END AS province, e.nu
  FROM e LEFT JOIN r ON e.ip = r.ip WHERE e.event = 'startup')
SELECT 'province-user-cnt:2021-12-01' AS hash_key, coalesce(province, 'null') || '-' || nu AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM located GROUP BY province, nu
"""

FIRST_SEEN_IN_ARRIVAL_ORDER = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset") - 1 AS copy
  FROM ({PARSED_MESSAGES}) WHERE event = 'startup'),
f AS (
  SELECT device_type, device, arg_min(struct_pack(topic := topic, partition := partition, "offset" := "offset", copy := copy),
                                      (record_ts, topic, partition, "offset", copy)) AS k
  FROM s WHERE device IS NOT NULL AND device_type IS NOT NULL GROUP BY device_type, device)
SELECT s.topic, s.partition, s."offset", s.device, s.device_type, s.os, s.time,
       CASE WHEN f.k IS NOT NULL THEN 1 ELSE s.nu END AS nu, s.nu2
FROM s LEFT JOIN f ON s.topic = f.k.topic AND s.partition = f.k.partition AND s."offset" = f.k."offset" AND s.copy = f.k.copy
"""

TOP_PRODUCTS_FROM_MESSAGES = f"""
WITH rows AS (
  SELECT event, category, product, time FROM ({PARSED_MESSAGES})
  WHERE event IS DISTINCT FROM 'startup' AND time IS NOT NULL AND product IS NOT NULL
), windows AS (
  SELECT event, category, product, time - ((time % 60000) + 60000) % 60000 - i * 60000 AS start_ms
  FROM rows CROSS JOIN range(5) AS t(i)
), counted AS (
  SELECT event, category, product, count(*) AS cnt, start_ms, start_ms + 300000 AS end_ms
  FROM windows GROUP BY event, category, product, start_ms
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event, category, start_ms ORDER BY cnt DESC, product) AS rank FROM counted
)
SELECT event, category, product, cnt, start_ms, end_ms, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
"""
