"""Per-run gates, selections and run reports agree with their DuckDB reference statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from monthfold.plans import audit

CASES = {
    "structure_check": (audit.structure_check, audit.STRUCTURE_CHECK_SQL),
    "null_rates": (audit.null_rates, audit.NULL_RATES_SQL),
    "duplicate_counts": (audit.duplicate_counts, audit.DUPLICATE_COUNTS_SQL),
    "range_check": (audit.range_check, audit.RANGE_CHECK_SQL),
    "series_stats": (audit.series_stats, audit.SERIES_STATS_SQL),
    "check_summary": (audit.check_summary, audit.CHECK_SUMMARY_SQL),
    "select_series": (audit.select_series, audit.SELECT_SERIES_SQL),
    "request_ranges": (audit.request_ranges, audit.REQUEST_RANGES_SQL),
    "scorecard": (audit.scorecard, audit.SCORECARD_SQL),
    "validate_batch": (audit.validate_batch, audit.VALIDATE_BATCH_SQL),
    "run_status": (audit.run_status, audit.RUN_STATUS_SQL),
    "run_summary": (audit.run_summary, audit.RUN_SUMMARY_SQL),
    "missing_series": (audit.missing_series, audit.MISSING_SERIES_SQL),
    "fetch_retry_plan": (audit.fetch_retry_plan, audit.FETCH_RETRY_PLAN_SQL),
    "run_audit": (audit.run_audit, audit.RUN_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
