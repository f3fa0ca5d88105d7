"""Payload parsing, cleaning and ingest agree with their DuckDB reference statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from monthfold.plans import ingest

CASES = {
    "flatten_payloads": (ingest.flatten_payloads, ingest.FLATTEN_PAYLOADS_SQL),
    "fetch_errors": (ingest.fetch_errors, ingest.FETCH_ERRORS_SQL),
    "clean_values": (ingest.clean_values, ingest.CLEAN_VALUES_SQL),
    "drop_missing": (ingest.drop_missing, ingest.DROP_MISSING_SQL),
    "quarantine_rows": (ingest.quarantine_rows, ingest.QUARANTINE_ROWS_SQL),
    "extract_counts": (ingest.extract_counts, ingest.EXTRACT_COUNTS_SQL),
    "ingest_payloads": (ingest.ingest_payloads, ingest.INGEST_PAYLOADS_SQL),
    "dedupe_first": (ingest.dedupe_first, ingest.DEDUPE_FIRST_SQL),
    "transform_batches": (ingest.transform_batches, ingest.TRANSFORM_BATCHES_SQL),
    "stamp_rows": (ingest.stamp_rows, ingest.STAMP_ROWS_SQL),
    "reconcile_store": (ingest.reconcile_store, ingest.RECONCILE_STORE_SQL),
    "value_revisions": (ingest.value_revisions, ingest.VALUE_REVISIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
