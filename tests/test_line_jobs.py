"""Traffic, word and reading jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from clickpulse.plans import reading_reports, traffic_reports, word_reports
from clickpulse.plans.sql import lines as sql
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    (traffic_reports.traffic_records, sql.TRAFFIC_RECORDS, "traffic_records"),
    (traffic_reports.unparsed_lines, sql.UNPARSED_TRAFFIC_LINES, "unparsed_lines"),
    (traffic_reports.heavy_traffic, sql.HEAVY_TRAFFIC, "heavy_traffic"),
    (traffic_reports.cumulative_traffic, sql.CUMULATIVE_TRAFFIC, "cumulative_traffic"),
    (traffic_reports.doubled_records, sql.DOUBLED_RECORDS, "doubled_records"),
    (traffic_reports.records_and_lines_as_text, sql.RECORDS_AND_LINES_AS_TEXT, "records_and_lines_as_text"),
    (traffic_reports.tokens_of_both_inputs, sql.TOKENS_OF_BOTH_INPUTS, "tokens_of_both_inputs"),
    (traffic_reports.routed_records, sql.ROUTED_RECORDS, "routed_records"),
    (word_reports.line_tokens, sql.LINE_TOKENS, "line_tokens"),
    (word_reports.kept_tokens, sql.KEPT_TOKENS, "kept_tokens"),
    (word_reports.running_word_counts, sql.RUNNING_WORD_COUNTS, "running_word_counts"),
    (word_reports.word_counts, sql.WORD_COUNTS, "word_counts"),
    (reading_reports.pair_averages, sql.PAIR_AVERAGES, "pair_averages"),
    (reading_reports.threshold_alerts, sql.THRESHOLD_ALERTS, "threshold_alerts"),
    (reading_reports.arrival_window_sums, sql.ARRIVAL_WINDOW_SUMS, "arrival_window_sums"),
]


@pytest.mark.parametrize("job,statement,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, sf001, job, statement, name):
    assert_same_rows(rows_of(job(spark, sf001)), sql_rows(duck(sf001), statement))
