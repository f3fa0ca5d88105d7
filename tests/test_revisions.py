"""Revisions reported from a stream don't depend on how and in which order files land."""

from __future__ import annotations

import pytest
from monthfold.sources.tables import read_table
from monthfold.streaming import revisions


def test_arrivals_are_shuffled_once(spark, sf0001):
    known = spark.createDataFrame([], revisions.ARRIVALS)
    plan = revisions.placed(read_table(spark, sf0001, "api_payloads"), known)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
