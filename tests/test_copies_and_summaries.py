"""Repeated landings, summaries of received rows, and columns that only a stored table has."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from monthfold import schema
from monthfold.functions import values
from monthfold.operators import quality
from monthfold.plans import audit, ingest
from monthfold.sources import payloads
from monthfold.sources.tables import read_table

#: A response with two periods, one of them without a number; made up for the test.
BODY = '{"config": {"series": [{"name": "S"}]}, "periods": [{"name": "Ene.2024", "values": ["1,5"]}, {"name": "Feb.2024", "values": ["n.d."]}]}'


def landed(spark, fetch_ids: list[int | None]):
    at = dt.datetime(2026, 1, 1)
    rows = [(i, 1, "s", "S", "2024-1", "2024-2", at, at, 200, BODY) for i in fetch_ids]
    return spark.createDataFrame(rows, schema.API_PAYLOADS)


def test_every_response_counts_once(spark):
    pay = landed(spark, [*range(300), 7, 7, 255])
    flat = payloads.flatten(pay)
    assert flat.count() == 600 and flat.select("fetch_id", "period_index").distinct().count() == 600
    counts = payloads.response_counts(pay).collect()
    assert len(counts) == 300 and {(r.n_periods, r.n_values) for r in counts} == {(2, 1)}


def test_only_repeated_responses_are_marked(spark):
    marked = payloads.mark_copies(landed(spark, [*range(300), 7, 255])).where("repeated")
    assert sorted(r.fetch_id for r in marked.collect()) == [7, 7, 255, 255]


def test_shared_marks_lose_no_rows(spark, monkeypatch):
    monkeypatch.setattr(payloads, "COPY_BUCKETS", 1)
    pay = landed(spark, [*range(2000), *range(0, 2000, 2)])
    assert payloads.mark_copies(pay).where("repeated").count() > 2000
    assert payloads.flatten(pay).count() == 4000


def test_bodies_are_never_shuffled(spark, sf0001):
    pay = spark.read.schema(schema.API_PAYLOADS).parquet(f"{sf0001}/api_payloads.parquet")
    for rows in (payloads.flatten(pay), payloads.response_counts(pay), payloads.landed_rows(pay)):
        plan = rows._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert shuffled and not any(re.search(r"\b(body|doc)#", columns) for columns in shuffled)


def batch(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [
        (1, 1, 0, "a", "Ene.2024", 5.0, "A", at), (1, 2, 0, "a", "Ene.2024", 5.0, "A2", at), (1, 2, 1, "a", "Ene.2024", 9.0, "A2", at),
        (1, 3, 0, "b", None, 1.0, "B", at), (2, 4, 0, None, "Feb.2024", 1.0, None, at), (2, 5, 0, "b", "Feb.2024", 99.0, "B", at),
    ]
    columns = "run_id long, fetch_id long, period_index int, series_id string, period_label string, value double, series_name string, landed_at timestamp_ntz"
    return spark.createDataFrame(rows, columns)


def test_gates_give_the_same_from_a_summary(spark):
    rows = batch(spark)
    runs = spark.createDataFrame([(1,), (2,), (3,)], "run_id long")
    rules = spark.createDataFrame([("a", 6.0, 10.0), ("b", 0.0, 9.0)], "series_id string, lower_bound double, upper_bound double")
    halves = quality.summary(rows.where("fetch_id < 3")).unionByName(quality.summary(rows.where("fetch_id >= 2 AND fetch_id != 2")))
    for short in (quality.summary(rows), quality.summary(halves)):
        for gate in (
            lambda b: quality.structure_check(runs, b), quality.null_rates, lambda b: quality.duplicate_counts(runs, b),
            lambda b: quality.check_summary(runs, b, rules), lambda b: quality.findings(runs, b, rules),
            lambda b: quality.validate(runs, b), lambda b: quality.range_check(quality.deduplicated(b), rules),
        ):
            assert sorted(map(str, gate(short).collect())) == sorted(map(str, gate(rows).collect()))


def test_findings_name_what_is_wrong(spark):
    runs = spark.createDataFrame([(1,), (2,), (3,)], "run_id long")
    rules = spark.createDataFrame([("b", 0.0, 9.0)], "series_id string, lower_bound double, upper_bound double")
    got = quality.findings(runs, quality.summary(batch(spark)), rules)
    assert {tuple(r) for r in got.collect()} == {
        (1, "structure", "info", 4), (1, "nulls:period_label", "critical", 1), (1, "duplicates", "warning", 2),
        (2, "structure", "info", 2), (2, "nulls:series_id", "critical", 1), (2, "ranges", "warning", 1),
        (3, "structure", "critical", 0),
    }


def test_series_are_counted_without_a_sketch_for_every_response(spark, sf0001):
    counts = ingest.approx_series_counts(spark, sf0001)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count" in line or "hll_sketch" in line]
    assert sketches and not any("fetch_id" in line for line in sketches)
    good = payloads.usable(read_table(spark, sf0001, "api_payloads")).join(read_table(spark, sf0001, "indicator_series"), "series_id")
    exact = good.groupBy("provider_code", F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("series_id").alias("series")
    )
    rows = exact.join(counts.withColumnRenamed("responses", "counted"), ["provider_code", "landing_day"], "full").collect()
    assert rows and all(r.responses == r.counted and abs(r.approx_series - r.series) <= 0.05 * r.series for r in rows)


def received(spark):
    """Responses made up for the test: one alone, one naming a month twice, a copy, and two of one run and series."""
    at = dt.datetime(2026, 1, 1)
    twice = BODY.replace("Feb.2024", "Ene.2024").replace("n.d.", "9")
    responses = [(1, 1, "a", BODY), (2, 1, "b", twice), (3, 2, "a", BODY), (3, 2, "a", BODY), (4, 3, "a", BODY), (5, 3, "a", twice)]
    rows = [(i, run, series, "S", "2024-1", "2024-2", at, at, 200, body) for i, run, series, body in responses]
    return spark.createDataFrame(rows, schema.API_PAYLOADS)


def test_only_rows_that_may_share_a_key_are_compared(spark):
    single, shared = payloads.flatten_by_run(received(spark))
    assert sorted((r.fetch_id, r.alone) for r in single.collect()) == [(1, True), (1, True), (2, False), (2, False)]
    assert sorted(r.fetch_id for r in shared.collect()) == [3, 3, 4, 4, 5, 5]


def test_gates_give_the_same_from_a_work_table(spark):
    pay = received(spark)
    plain, short = ingest.received_batch(pay), audit.received_summary(pay)
    runs = spark.createDataFrame([(1,), (2,), (3,), (4,)], "run_id long")
    rules = spark.createDataFrame([("a", 6.0, 10.0), ("b", 0.0, 9.0)], "series_id string, lower_bound double, upper_bound double")
    assert short.where("alone").count() == 1
    for gate in (
        lambda b: quality.structure_check(runs, b), quality.null_rates, lambda b: quality.duplicate_counts(runs, b),
        lambda b: quality.check_summary(runs, b, rules), lambda b: quality.findings(runs, b, rules),
        lambda b: quality.validate(runs, b), lambda b: quality.range_check(quality.deduplicated(b), rules),
    ):
        assert sorted(map(str, gate(short).collect())) == sorted(map(str, gate(plain).collect()))


def test_a_negative_zero_is_a_zero_in_the_work_table(spark):
    pay = received(spark).where("fetch_id = 1").withColumn("body", F.replace("body", F.lit("1,5"), F.lit("-0")))
    assert [str(r.value) for r in audit.received_summary(pay).collect()] == ["0.0"]


def test_observations_clean_each_value_once(spark, sf0001):
    found = payloads.observations(read_table(spark, sf0001, "api_payloads"), copies=True)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum(values.NUMBER_FORMAT in step for step in plan.splitlines()) == 1
