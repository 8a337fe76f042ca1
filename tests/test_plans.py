"""Physical-plan properties of the batch jobs: JVM-only operators, no single-partition bottlenecks."""

from __future__ import annotations

import re

import pytest

from clickpulse.plans import app_reports, message_jobs, reading_reports, traffic_reports, word_reports

NATIVE_JOBS = [
    app_reports.startups_by_os, app_reports.startups_by_hour, app_reports.located_events,
    app_reports.location_dimension, app_reports.startups_by_province, app_reports.sliding_product_counts,
    app_reports.top_products, app_reports.first_seen_startups, app_reports.first_seen_counts_by_os,
    app_reports.new_devices_by_type, app_reports.hourly_active_devices, app_reports.first_seen_counts_by_province,
    message_jobs.parsed_events, message_jobs.rejected_messages, message_jobs.latest_record_per_id,
    message_jobs.os_startup_counts, message_jobs.first_seen_in_arrival_order, message_jobs.top_products_from_messages,
    traffic_reports.traffic_records, traffic_reports.cumulative_traffic, traffic_reports.tokens_of_both_inputs,
    word_reports.word_counts, word_reports.running_word_counts,
    reading_reports.pair_averages, reading_reports.threshold_alerts, reading_reports.arrival_window_sums,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_runs_without_python_and_without_single_partition(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


GLOBAL_PREFIX_JOBS = [app_reports.event_watermark, app_reports.late_product_rows, app_reports.late_rows_by_window]


@pytest.mark.parametrize("job", GLOBAL_PREFIX_JOBS, ids=[j.__name__ for j in GLOBAL_PREFIX_JOBS])
def test_watermark_prefix_is_the_only_global_step(spark, sf0001, job):
    # The running maximum over all rows needs one global ordering of block totals
    # (one row per block), never of the rows themselves.
    plan = _plan(job(spark, sf0001))
    assert plan.count("SinglePartition") <= 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_late_rows_are_ranked_in_small_blocks(spark, sf0001):
    # One task ranks a whole block; a block of a million events takes hundreds of MB.
    plan = _plan(app_reports.late_rows_by_batch(spark, sf0001))
    blocks = {int(float(size)) for size in re.findall(r"FLOOR\(\(cast\(seq#\d+L as double\) / ([\d.E]+)\)\)", plan)}
    assert blocks and max(blocks) <= 1 << 16


def test_parquet_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(app_reports.startups_by_os(spark, sf0001))
    assert "ReadSchema: struct<os:string,event:string,nu:int>" in plan or "struct<os:string,event:string,nu:int>" in plan
    assert "EqualTo(event,startup)" in plan
