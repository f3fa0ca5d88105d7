"""Store and catalog views agree with their DuckDB reference statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from monthfold.plans import store_views as sv

CASES = {
    "long_facts": (sv.long_facts, sv.LONG_FACTS_SQL),
    "calendar": (sv.calendar, sv.CALENDAR_SQL),
    "pivot_wide": (sv.pivot_wide, sv.PIVOT_WIDE_SQL),
    "annual_stats": (sv.annual_stats, sv.ANNUAL_STATS_SQL),
    "label_order_annual_stats": (sv.label_order_annual_stats, sv.LABEL_ORDER_ANNUAL_STATS_SQL),
    "series_pair": (sv.series_pair, sv.SERIES_PAIR_SQL),
    "series_lags": (sv.series_lags, sv.SERIES_LAGS_SQL),
    "trend": (sv.trend, sv.TREND_SQL),
    "drop_alerts": (sv.drop_alerts, sv.DROP_ALERTS_SQL),
    "outliers": (sv.outliers, sv.OUTLIERS_SQL),
    "freshness": (sv.freshness, sv.FRESHNESS_SQL),
    "watermarks": (sv.watermarks, sv.WATERMARKS_SQL),
    "label_order_watermarks": (sv.label_order_watermarks, sv.LABEL_ORDER_WATERMARKS_SQL),
    "next_periods": (sv.next_periods, sv.NEXT_PERIODS_SQL),
    "series_gaps": (sv.series_gaps, sv.SERIES_GAPS_SQL),
    "store_audit": (sv.store_audit, sv.STORE_AUDIT_SQL),
    "renamed_series": (sv.renamed_series, sv.RENAMED_SERIES_SQL),
    "pair_correlation": (sv.pair_correlation, sv.PAIR_CORRELATION_SQL),
    "catalog_coverage": (sv.catalog_coverage, sv.CATALOG_COVERAGE_SQL),
    "rules_check": (sv.rules_check, sv.RULES_CHECK_SQL),
    "pct_change": (sv.pct_change, sv.PCT_CHANGE_SQL),
    "moving_avg": (sv.moving_avg, sv.MOVING_AVG_SQL),
    "seasonal_adjust": (sv.seasonal_adjust, sv.SEASONAL_ADJUST_SQL),
    "lead_lag_scan": (sv.lead_lag_scan, sv.LEAD_LAG_SCAN_SQL),
    "label_order_enrich": (sv.label_order_enrich, sv.LABEL_ORDER_ENRICH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
