"""DuckDB statements of the traffic, word and reading jobs.

``java_split`` and ``java_trim`` render Java's splitting and trimming rules as
SQL expressions, so each statement stays a single SELECT.
"""

from __future__ import annotations

import re


def java_split(expr: str, delimiter: str) -> str:
    d = re.escape(delimiter)
    stripped = f"regexp_replace({expr}, '({d})+$', '')"
    return (
        f"(CASE WHEN {expr} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '{delimiter}') END)"
    )


def java_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def trimmed_split(expr: str, delimiter: str) -> str:
    return f"list_transform({java_split(expr, delimiter)}, lambda t: {java_trim('t')})"


_F = f"{trimmed_split('line', ',')}"

TRAFFIC_RECORDS = f"""
WITH f AS (SELECT seq, {_F} AS f FROM traffic_log)
SELECT seq, TRY_CAST(f[1] AS BIGINT) AS time, f[2] AS domain, TRY_CAST(f[3] AS DOUBLE) AS traffic
FROM f
WHERE len(f) >= 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL
"""

UNPARSED_TRAFFIC_LINES = f"""
SELECT seq, line FROM traffic_log WHERE seq NOT IN (SELECT seq FROM ({TRAFFIC_RECORDS}))
"""

HEAVY_TRAFFIC = f"SELECT * FROM ({TRAFFIC_RECORDS}) WHERE traffic > 3000"

CUMULATIVE_TRAFFIC = f"""
SELECT seq, domain,
       first_value(time) OVER (PARTITION BY domain ORDER BY seq) AS time,
       sum(traffic) OVER (PARTITION BY domain ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS traffic_sum
FROM ({TRAFFIC_RECORDS})
"""

DOUBLED_RECORDS = f"SELECT * FROM ({TRAFFIC_RECORDS}) UNION ALL SELECT * FROM ({TRAFFIC_RECORDS})"

RECORDS_AND_LINES_AS_TEXT = f"""
SELECT 'Access{{time=' || time || ', domain=''' || domain || ''', traffic=' || CAST(traffic AS VARCHAR) || '}}' AS value
FROM ({TRAFFIC_RECORDS})
UNION ALL
SELECT 'String ===> ' || line AS value FROM word_lines
"""

TOKENS_OF_BOTH_INPUTS = f"""
SELECT 'left' AS side, seq, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS token
FROM (SELECT seq, {java_split('line', ' ')} AS a FROM word_lines)
UNION ALL
SELECT 'right' AS side, seq, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS token
FROM (SELECT seq, {java_split('line', ',')} AS a FROM traffic_log)
"""

ROUTED_RECORDS = f"""
SELECT seq, domain,
       CASE WHEN domain = 'search.example' THEN 0 WHEN domain = 'a.example' THEN 1 ELSE 2 END AS partition
FROM ({TRAFFIC_RECORDS})
"""

LINE_TOKENS = f"""
SELECT seq, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS token
FROM (SELECT seq, {java_split('line', ',')} AS a FROM word_lines)
"""

_TRIMMED_TOKENS = f"""
SELECT seq, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS token
FROM (SELECT seq, {trimmed_split('line', ',')} AS a FROM word_lines)
"""

KEPT_TOKENS = f"SELECT * FROM ({_TRIMMED_TOKENS}) WHERE token <> '' AND token <> 'spam'"

RUNNING_WORD_COUNTS = f"""
SELECT seq, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM ({_TRIMMED_TOKENS})
"""

WORD_COUNTS = f"""
SELECT token AS word, count(*) AS cnt
FROM (SELECT unnest({trimmed_split('lower(line)', ',')}) AS token FROM word_lines)
GROUP BY token
"""

PAIR_AVERAGES = """
WITH r AS (
  SELECT sensor_id, seq, value, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn
  FROM readings WHERE value IS NOT NULL)
SELECT sensor_id, max(seq) AS end_seq, sum(value) / 2.0 AS avg
FROM r GROUP BY sensor_id, (rn - 1) // 2 HAVING count(*) = 2
"""

THRESHOLD_ALERTS = """
WITH r AS (
  SELECT sensor, seq, value, row_number() OVER (PARTITION BY sensor ORDER BY seq) AS rn
  FROM readings WHERE sensor IS NOT NULL AND value IS NOT NULL AND value >= 100)
SELECT sensor, sensor || ' 超过指定阈值 ' AS label, max(seq) AS end_seq, list(value ORDER BY seq) AS "values"
FROM r GROUP BY sensor, (rn - 1) // 3 HAVING count(*) = 3
"""

ARRIVAL_WINDOW_SUMS = """
SELECT make_timestamp((epoch_us(read_at) // 5000000) * 5000000) AS start,
       make_timestamp((epoch_us(read_at) // 5000000) * 5000000 + 5000000) AS "end",
       sum(value) AS total, count(*) AS n
FROM readings GROUP BY 1, 2
"""
