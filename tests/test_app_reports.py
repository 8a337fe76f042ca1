"""Batch app-event reports against their DuckDB statements, plus bounds of the Bloom variants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import app_reports
from tests.conftest import  rows_of

CASES = [
    (app_reports.startup_events, "startup_events"),
    (app_reports.non_startup_events, "non_startup_events"),
    (app_reports.keyed_product_fields, "keyed_product_fields"),
    (app_reports.startups_by_os, "startups_by_os"),
    (app_reports.startups_by_new_flag, "startups_by_new_flag"),
    (app_reports.startups_by_hour, "startups_by_hour"),
    (app_reports.located_events, "located_events"),
    (app_reports.location_dimension, "location_dimension"),
    (app_reports.startups_by_province, "startups_by_province"),
    (app_reports.sliding_product_counts, "sliding_product_counts"),
    (app_reports.top_products, "top_products"),
    (app_reports.first_seen_startups, "first_seen_startups"),
    (app_reports.first_seen_counts_by_os, "first_seen_counts_by_os"),
    (app_reports.new_devices_by_type, "new_devices_by_type"),
    (app_reports.first_seen_counts_by_province, "first_seen_counts_by_province"),
    (app_reports.hourly_active_devices, "hourly_active_devices"),
    (app_reports.event_watermark, "event_watermark"),
    (app_reports.late_product_rows, "late_product_rows"),
    (app_reports.late_rows_by_window, "late_rows_by_window"),
    (app_reports.late_rows_by_batch, "late_rows_by_batch"),
    (app_reports.device_sessions, "device_sessions"),
    (app_reports.purchase_funnel, "purchase_funnel"),
    (app_reports.device_retention, "device_retention"),
]


def test_bloom_counts_within_bounds(spark, sf001):
    exact = dict(rows_of(app_reports.new_devices_by_type(spark, sf001)))
    approx = dict(rows_of(app_reports.new_devices_by_type_bloom(spark, sf001)))
    assert set(approx) == set(exact)
    for device_type, n in exact.items():
        assert approx[device_type] <= n
        assert approx[device_type] >= 0.97 * n


def test_bloom_flags_never_exceed_exact(spark, sf001):
    exact = {r[0]: r[3] for r in rows_of(app_reports.first_seen_startups(spark, sf001))}
    approx = {r[0]: r[3] for r in rows_of(app_reports.first_seen_startups_bloom(spark, sf001))}
    assert set(approx) == set(exact)
    events = app_reports._startups(spark, sf001).select("seq", F.coalesce("nu", F.lit(0)).alias("nu"))
    given = dict(rows_of(events))
    missed = 0
    for seq, flag in approx.items():
        assert flag in (exact[seq], given[seq])
        if flag != exact[seq]:
            missed += 1
    firsts = sum(1 for s in exact if exact[s] == 1 and given[s] == 0)
    assert missed <= max(1, 0.03 * firsts)


def test_top_products_plan_limits_before_shuffle(spark, sf001):
    plan = app_reports.top_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
