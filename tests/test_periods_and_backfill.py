"""Label jobs, backfill, enrichment and watermarks against plain-Python restatements."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from compare import duck
from monthfold.plans import store_views
from monthfold.plans.ingest import FLATTEN_PAYLOADS_SQL

folders = pytest.mark.parametrize("folder", ["sf0001", "odd"])


def texts(data_dir, sql, *columns):
    names, rows = duck(data_dir, sql)
    found = {row[names.index(c)] for row in rows for c in columns}
    return found - {None}


@folders
def test_every_label_is_parsed_or_explained(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labels = texts(data_dir, "SELECT * FROM indicator_store", "period_label")
    labels |= texts(data_dir, FLATTEN_PAYLOADS_SQL, "period_label")
    want = {}
    for label in labels:
        day = brute.label_date(label)
        error = None if day else "unknown_month" if brute.LABEL.fullmatch(label) else "bad_format"
        want[label] = (day.year, day.month, day, None) if day else (None, None, None, error)
    rows = store_views.normalize_periods(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {r.period_label: (r.year, r.month, r.period_date, r.error) for r in rows} == want


@folders
def test_every_requested_month_is_labelled(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    months = texts(data_dir, "SELECT * FROM api_payloads", "request_start", "request_end")
    months |= texts(data_dir, "SELECT * FROM fetch_runs", "forced_start", "end_period")
    want = {m: (d := brute.api_date(m)) and f"{brute.TOKENS[d.month - 1]}.{d.year}" for m in months}
    rows = store_views.label_periods(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {r.api_period: r.label for r in rows} == want
