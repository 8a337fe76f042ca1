"""Run a batch job by name and write its result as parquet.

    python -m clickpulse <job> <tables_folder> <output_folder> [--master local[8]]

The job names are those listed by ``python -m clickpulse --list``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.plans import app_reports, message_jobs, reading_reports, traffic_reports, word_reports
from clickpulse.session import build_session

BATCH_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "top_products": app_reports.top_products,
    "sliding_count": app_reports.sliding_product_counts,
    "filter_event_is": app_reports.startup_events,
    "filter_event_is_not": app_reports.non_startup_events,
    "project_fields": app_reports.keyed_product_fields,
    "startups_by_os": app_reports.startups_by_os,
    "startups_by_new_flag": app_reports.startups_by_new_flag,
    "startups_by_hour": app_reports.startups_by_hour,
    "startups_by_province": app_reports.startups_by_province,
    "enrich_geo": app_reports.located_events,
    "geo_dimension": app_reports.location_dimension,
    "first_seen": app_reports.first_seen_startups,
    "first_seen_counts_by_os": app_reports.first_seen_counts_by_os,
    "first_seen_counts_by_province": app_reports.first_seen_counts_by_province,
    "new_devices_by_type": app_reports.new_devices_by_type,
    "first_seen_bloom": app_reports.first_seen_startups_bloom,
    "new_devices_by_type_bloom": app_reports.new_devices_by_type_bloom,
    "hourly_active_devices": app_reports.hourly_active_devices,
    "event_watermark": app_reports.event_watermark,
    "late_product_rows": app_reports.late_product_rows,
    "late_rows_by_window": app_reports.late_rows_by_window,
    "late_rows_by_batch": app_reports.late_rows_by_batch,
    "device_sessions": app_reports.device_sessions,
    "purchase_funnel": app_reports.purchase_funnel,
    "device_retention": app_reports.device_retention,
    "source_kafka_values": message_jobs.topic_values,
    "source_kafka_with_id": message_jobs.record_ids,
    "parse_events": message_jobs.parsed_events,
    "parse_rejects": message_jobs.rejected_messages,
    "sink_latest_by_id": message_jobs.latest_record_per_id,
    "os_startup_counts": message_jobs.os_startup_counts,
    "new_flag_counts": message_jobs.new_flag_counts,
    "province_startup_counts": message_jobs.province_startup_counts,
    "first_seen_job": message_jobs.first_seen_in_arrival_order,
    "top_products_job": message_jobs.top_products_from_messages,
    "parse_delimited": traffic_reports.traffic_records,
    "traffic_rejects": traffic_reports.unparsed_lines,
    "filter_traffic": traffic_reports.heavy_traffic,
    "running_sum": traffic_reports.cumulative_traffic,
    "union_all": traffic_reports.doubled_records,
    "co_map": traffic_reports.records_and_lines_as_text,
    "co_flat_map": traffic_reports.tokens_of_both_inputs,
    "explode_tokens": word_reports.line_tokens,
    "filter_tokens": word_reports.kept_tokens,
    "word_count": word_reports.word_counts,
    "running_count": word_reports.running_word_counts,
    "count_window_avg": reading_reports.pair_averages,
    "threshold_alert": reading_reports.threshold_alerts,
    "tumbling_sum": reading_reports.arrival_window_sums,
}


def run(spark: SparkSession, job: str, tables_folder: str, output_folder: str) -> None:
    """Compute ``job`` over the tables in ``tables_folder`` and write it to ``output_folder``, which must not exist yet."""
    BATCH_JOBS[job](spark, tables_folder).write.parquet(output_folder)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(BATCH_JOBS)))
        return
    if args.job not in BATCH_JOBS or not args.tables_folder or not args.output_folder:
        parser.error("give a job from --list, a tables folder and an output folder")
    spark = build_session(f"clickpulse-{args.job}", master=args.master)
    run(spark, args.job, args.tables_folder, args.output_folder)
