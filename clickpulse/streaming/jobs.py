"""Streaming DataFrames of the continuous jobs.

Each builder takes a streaming input (a topic subscription, a folder of landing
files) and returns the streaming result; sinks and triggers are chosen by the
caller (see :mod:`clickpulse.streaming.runner`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import SLIDE_MS, TOP_N, TUMBLE_MS, WATERMARK_DELAY_MS, WINDOW_MS
from clickpulse.functions.events import flag_or_zero, is_not_startup, is_startup
from clickpulse.functions.timefmt import event_timestamp
from clickpulse.operators import geo, ranking
from clickpulse.operators.parsing import parse_events, parse_traffic
from clickpulse.plans import word_reports
from clickpulse.sinks.topic import labelled_message
from clickpulse.streaming import runner, stateful


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def word_count_stream(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Running counts of lower-cased, ``;``-split, trimmed, non-empty words (``update`` mode)."""
    words = word_reports.semicolon_words(lines, line_col)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def lower_comma_word_count_stream(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Running counts of lower-cased, ``,``-split, untrimmed words, empty words included."""
    words = word_reports.comma_words(lines, line_col, lower=True, trim=False)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def comma_word_count_stream(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Running counts of ``,``-split, trimmed, case-kept words, empty words included."""
    words = word_reports.comma_words(lines, line_col, lower=False, trim=True)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_messages_stream(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``word, value``: every updated comma word count as the message ``word : n`` (``update`` mode)."""
    counts = comma_word_count_stream(lines, line_col)
    return counts.select("word", labelled_message(F.col("word"), F.col("cnt")).alias("value"))


def space_word_count_stream(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Running counts of words split on one space, untrimmed and case kept."""
    words = word_reports.space_words(lines, line_col)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def traffic_total_stream(lines: DataFrame) -> DataFrame:
    """Running traffic total per domain and the time of the domain's lowest-seq record."""
    records = parse_traffic(lines)
    return records.groupBy("domain").agg(
        F.min_by("time", "seq").alias("time"), F.sum("traffic").alias("traffic_sum")
    )


def startups_by_os_stream(events: DataFrame) -> DataFrame:
    """Running startup counts per ``(os, nu)``."""
    return events.filter(is_startup()).groupBy("os", flag_or_zero(F.col("nu")).alias("nu")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def startups_by_province_stream(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Running startup counts per located ``(province, nu)``; only startups cross the lookup join."""
    located = geo.enrich_geo(events.filter(is_startup()).select("ip", "province", "city", "nu"), lookups)
    return located.groupBy("province", flag_or_zero(F.col("nu")).alias("nu")).agg(F.count(F.lit(1)).alias("cnt"))


def enrich_geo_stream(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Events joined to the static lookup table (stream-static left join, no state)."""
    return geo.enrich_geo(events, lookups)


def _watermarked_product_rows(events: DataFrame, delay_ms: int) -> DataFrame:
    """Event-time rows with a watermark over all events, then only rankable product events.

    The filter mentions the event-time column so that Catalyst keeps it above
    the watermark: startups and rows without a product still advance time.
    Rows without a time fall out at window assignment.
    """
    timed = events.withColumn("ts", event_timestamp(F.col("time"))).withWatermark("ts", _interval(delay_ms))
    keep = (is_not_startup() & F.col("product.name").isNotNull()) | F.col("ts").isNull()
    return timed.filter(keep).select(
        "event", F.col("product.category").alias("category"), F.col("product.name").alias("product"), "ts"
    )


def windowed_counts_stream(
    events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS
) -> DataFrame:
    """Counts per product and sliding event-time window; in ``append`` mode a window is emitted
    once the watermark passes its end, and rows arriving after that are left out."""
    rows = _watermarked_product_rows(events, delay_ms)
    counted = rows.groupBy(
        F.window("ts", _interval(size_ms), _interval(slide_ms)).alias("window"), "event", "category", "product"
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return counted


def window_bounds(df: DataFrame) -> DataFrame:
    return df.withColumn("start_ms", F.unix_millis(F.col("window.start"))).withColumn(
        "end_ms", F.unix_millis(F.col("window.end"))
    )


def late_dropping_counts_stream(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Windowed counts with ms bounds; late rows of closed windows are dropped (no allowed lateness)."""
    return window_bounds(windowed_counts_stream(events, delay_ms)).select(
        "event", "category", "product", "cnt", "start_ms", "end_ms"
    )


RANKING_KEYS = ["event", "category", "start_ms"]


def ranked_windows(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per event, category and window of product counts, its ``n`` top ``products`` and their ``counts`` as lists."""
    top = ranking.top_products(counts, n).groupBy("event", "category", "start_ms", "end_ms").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product", "cnt"))).alias("top")
    )
    return top.select(
        "event", "category", "start_ms", "end_ms", F.col("top.product").alias("products"), F.col("top.cnt").alias("counts")
    )


def top_products_writer(path: str, n: int = TOP_N) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for :func:`late_dropping_counts_stream` in ``append`` mode: store each window's
    ranking when the window closes.

    All counts of a window leave the stream's state in the same micro-batch, so ranking that batch is final and needs
    no state of its own. Each task keeps ``n`` products per window before the shuffle. A retried batch writes the
    same rankings again; read them with ``runner.read_latest_totals(spark, path, RANKING_KEYS)``.
    """
    write = runner.latest_totals_writer(path)

    def rank_closed_windows(counts: DataFrame, batch_id: int) -> None:
        write(ranked_windows(counts, n), batch_id)

    return rank_closed_windows


def processing_time_sums_stream(values: DataFrame, value_col: str = "value", size_ms: int = TUMBLE_MS) -> DataFrame:
    """Unkeyed sum per tumbling window of wall-clock processing time (``update`` mode).

    The processing time is taken once per micro-batch (``current_timestamp`` is
    constant within a batch), as a clock on the receiving side would stamp it.
    The clock never goes back, so a window leaves the state once it is over.
    """
    stamped = values.withColumn("processed_at", F.current_timestamp()).withWatermark("processed_at", "0 seconds")
    return (
        stamped.groupBy(F.window("processed_at", _interval(size_ms)).alias("w"))
        .agg(F.sum(value_col).alias("total"), F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "total", "n")
    )


FIRST_SEEN_STREAM_COLUMNS = ["topic", "partition", "offset", "device", "device_type", "os", "time", "nu", "nu2"]


def first_seen_messages_stream(records: DataFrame, flag_col: str = "nu2") -> DataFrame:
    """Parsed startups of message records with ``flag_col = 1`` on each device's first startup in its type.

    Arrival order is record time, then topic, partition and offset.
    """
    # Only a message with the word, or with an escape that may spell it, can be a startup; the others need no parsing.
    candidates = records.filter(F.col("value").contains("startup") | F.col("value").contains("\\"))
    events = parse_events(candidates, keep=("topic", "partition", "offset", "record_ts"))
    startups = events.filter(is_startup())
    return stateful.first_seen_stream(
        startups, flag_col, ["record_ts", "topic", "partition", "offset"], FIRST_SEEN_STREAM_COLUMNS
    )
