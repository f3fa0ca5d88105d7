"""Operators on small hand-built frames: expected values and boundary cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from monthfold import schema
from monthfold.functions import periods, values
from monthfold.operators import patterns, quality, views, windows
from monthfold.sources import payloads

T0 = dt.datetime(2026, 1, 1)
MONTHS = periods.MONTH_TOKENS


def store_frame(spark, rows):
    """rows: (series_id, period_label, value[, series_name[, loaded_at]])."""
    full = []
    for i, r in enumerate(rows):
        sid, label, value = r[:3]
        name = r[3] if len(r) > 3 else "name"
        loaded = r[4] if len(r) > 4 else T0
        full.append((i + 1, sid, label, value, name, loaded))
    return spark.createDataFrame(full, schema.INDICATOR_STORE)


def col(df, name, order_by=("series_id", "period_date")):
    return [r[name] for r in df.orderBy(*order_by).collect()]


def close(a, b):
    return all(
        (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-4))
        for x, y in zip(a, b)
    ) and len(a) == len(b)


# ---------------------------------------------------------------- cleaning
@pytest.mark.parametrize(
    "text, expected",
    [
        ("123.45", 123.45), ("123,45", 123.45), ("-1.5", -1.5), ("3,4512", 3.4512), (" 1e3 ", 1000.0),
        ("1,234", 1.234), ("", None), ("n.d.", None), ("  ", None), ("abc", None), ("1,234.5", None),
        ("nan", None), ("NaN", None), ("inf", None), ("1d", None), ("1e999", None), ("1_000", None),
        ("0x1p3", None), ("-", None), ("…", None), (None, None), (".5", 0.5), ("5.", 5.0), ("\t7\n", 7.0),
    ],
)
def test_clean_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(values.clean_number(F.col("t")).alias("v")).first().v
    assert got == expected


# ---------------------------------------------------------------- periods
def test_label_parsing(spark):
    labels = ["Ene.2020", "Dic.2025", "Abr.2024", "invalido", "Xxx.2024", "Set.2021", "ene.2021", "Mar.21", " Ene.2024", "2024-01", "Ene.2024\n", None]
    df = spark.createDataFrame([(l,) for l in labels], "period_label string").select(
        "period_label",
        periods.label_year(F.col("period_label")).alias("y"),
        periods.label_month(F.col("period_label")).alias("m"),
        periods.label_date(F.col("period_label")).alias("d"),
        periods.label_error(F.col("period_label")).alias("e"),
    )
    got = {r.period_label: (r.y, r.m, r.d, r.e) for r in df.collect()}
    assert got["Ene.2020"] == (2020, 1, dt.date(2020, 1, 1), None)
    assert got["Dic.2025"] == (2025, 12, dt.date(2025, 12, 1), None)
    assert got["Abr.2024"] == (2024, 4, dt.date(2024, 4, 1), None)
    for bad in ("Xxx.2024", "Set.2021", "ene.2021"):
        assert got[bad] == (None, None, None, "unknown_month")
    for bad in ("invalido", "Mar.21", " Ene.2024", "2024-01", "Ene.2024\n", None):
        assert got[bad] == (None, None, None, "bad_format")


def test_api_months_and_labels(spark):
    df = spark.createDataFrame([("2020-1",), ("2025-12",), ("2020-13",), ("2023/1",), ("Ene.2023",), ("2023-01",)], "t string")
    got = {r.t: r.l for r in df.select("t", periods.api_label(F.col("t")).alias("l")).collect()}
    assert got == {"2020-1": "Ene.2020", "2025-12": "Dic.2025", "2020-13": None, "2023/1": None, "Ene.2023": None, "2023-01": None}


def test_next_periods(spark):
    store = store_frame(spark, [("a", "Abr.2025", 1.0), ("b", "Dic.2025", 1.0), ("d", "Ene.2023", None), ("d", "Set.2029", 1.0)])
    catalog = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "series_id string")
    got = {r.series_id: r.next_period for r in views.next_periods(catalog, store).collect()}
    assert got == {"a": "2025-5", "b": "2026-1", "c": "2020-1", "d": "2023-2"}


# ---------------------------------------------------------------- windows
def test_a_series_with_equal_changes_leads_nothing(spark):
    """Made-up values: one series doubles every month, the other runs two months ahead of inflation."""
    labels = [f"{m}.{year}" for year in (2018, 2019, 2020, 2021) for m in MONTHS]
    moves = [(i * 7) % 11 + 1.0 for i in range(50)]
    ahead = [100.0]
    for move in moves[3:]:
        ahead.append(ahead[-1] * (1 + move / 100))
    rows = [("doubles", label, 2.0**i) for i, label in enumerate(labels)]
    rows += [(patterns.INFLATION, label, moves[i]) for i, label in enumerate(labels)]
    rows += [("ahead", label, ahead[i]) for i, label in enumerate(labels)]
    found = {r.series_id: r for r in patterns.lead_lag(store_frame(spark, rows)).collect()}
    assert set(found) == {"ahead"}
    assert found["ahead"].lag_months == 2 and math.isclose(found["ahead"].correlation, 1.0)


def twelve_months(spark):
    return store_frame(spark, [("s", f"{m}.2020", float(i + 1)) for i, m in enumerate(MONTHS)])


def test_calendar_order_versus_label_order(spark):
    store = twelve_months(spark)
    by_date = windows.with_derived(views.valid_rows(store), order="date")
    by_label = windows.with_derived(views.valid_rows(store), order="label")
    pick = lambda df, c: {r.period_label: r[c] for r in df.collect()}
    d_pct, l_pct = pick(by_date, "pct_change"), pick(by_label, "pct_change")
    d_ma, l_ma = pick(by_date, "moving_avg_3"), pick(by_label, "moving_avg_3")
    assert d_pct["Ene.2020"] is None and math.isclose(d_pct["Abr.2020"], 33.3333333, rel_tol=1e-6)
    assert math.isclose(d_pct["May.2020"], 25.0)
    assert math.isclose(l_pct["Ene.2020"], -91.6666666, rel_tol=1e-6) and l_pct["Abr.2020"] is None
    assert math.isclose(l_pct["May.2020"], 66.6666666, rel_tol=1e-6)
    assert (d_ma["Ene.2020"], d_ma["Abr.2020"], d_ma["May.2020"]) == (1.0, 3.0, 4.0)
    assert math.isclose(l_ma["Ene.2020"], 7.0) and math.isclose(l_ma["Abr.2020"], 4.0)
    assert math.isclose(l_ma["May.2020"], 4.6666666, rel_tol=1e-6)
    marks = views.watermarks(store).first()
    assert marks.last_period_label == "Dic.2020"
    assert views.label_order_watermarks(store).first().last_period_label == "Sep.2020"
    annual = views.annual_stats(store).first()
    assert (annual.open_value, annual.close_value, annual.mean_value) == (1.0, 12.0, 6.5)
    assert math.isclose(annual.stddev_value, 3.6056, rel_tol=1e-4)
    by_text = views.label_order_annual_stats(store).first()
    assert (by_text.open_value, by_text.close_value) == (4.0, 9.0)


def test_pct_change_and_moving_mean_basics(spark):
    store = store_frame(spark, [("a", "Ene.2020", 100.0), ("a", "Feb.2020", 110.0), ("a", "Mar.2020", 120.0),
                                ("b", "Ene.2020", 500.0), ("b", "Feb.2020", 600.0)])
    out = windows.with_derived(views.valid_rows(store))
    got = {(r.series_id, r.period_label): (r.pct_change, r.moving_avg_3) for r in out.collect()}
    assert got[("a", "Ene.2020")] == (None, 100.0)
    assert close([got[("a", "Feb.2020")][0]], [10.0]) and got[("a", "Feb.2020")][1] == 105.0
    assert got[("a", "Mar.2020")][1] == 110.0
    assert close([got[("b", "Feb.2020")][0]], [20.0]) and got[("b", "Ene.2020")][0] is None


def test_zero_previous_gives_null_changes(spark):
    store = store_frame(spark, [("a", "Ene.2020", 0.0), ("a", "Feb.2020", 1.0)])
    t = views.trend(store).orderBy("period_date").collect()
    assert [r.pct_change_mom for r in t] == [None, None]
    p = windows.with_pct_change(views.valid_rows(store)).orderBy("period_date").collect()
    assert [r.pct_change for r in p] == [None, None]


def test_drop_alert_boundary(spark):
    store = store_frame(spark, [("a", "Ene.2020", 100.0), ("a", "Feb.2020", 95.0), ("a", "Mar.2020", 90.0)])
    assert col(views.trend(store), "drop_alert") == [0, 0, 1]
    alerts = views.drop_alerts(store).collect()
    assert [r.period_label for r in alerts] == ["Mar.2020"]


def test_rows_not_months_after_a_gap(spark):
    store = store_frame(spark, [("a", "Ene.2020", 1.0), ("a", "Feb.2020", 2.0), ("a", "Abr.2020", 4.0),
                                ("b", "Feb.2020", 20.0), ("b", "Mar.2020", 30.0), ("b", "Abr.2020", 40.0)])
    pair = {r.period_label: r for r in views.series_pair(store, "a", "b").collect()}
    assert len(pair) == 4
    assert [pair[m].lag1_a for m in ("Ene.2020", "Feb.2020", "Mar.2020", "Abr.2020")] == [None, 1.0, None, 2.0]
    assert [pair[m].lag1_b for m in ("Ene.2020", "Feb.2020", "Mar.2020", "Abr.2020")] == [None, None, 20.0, 30.0]
    gaps = views.series_gaps(store).collect()
    assert [(g.series_id, g.period_label) for g in gaps] == [("a", "Mar.2020")]


def test_pivot_keeps_months_of_unlisted_series(spark):
    store = store_frame(spark, [("x", "Ene.2020", 1.0), ("y", "Feb.2020", 2.0)])
    rows = {r.period_label: r for r in views.pivot_wide(store, ["x"]).collect()}
    assert rows["Ene.2020"].x == 1.0 and rows["Feb.2020"].x is None


def test_single_row_year(spark):
    a = views.annual_stats(store_frame(spark, [("a", "Ene.2020", 5.0)])).first()
    assert a.stddev_value is None and a.open_value == a.close_value == 5.0


def test_open_and_close_keep_null_values(spark):
    a = views.annual_stats(store_frame(spark, [("a", "Ene.2020", None), ("a", "Feb.2020", 2.0), ("a", "Mar.2020", None)])).first()
    assert (a.open_value, a.close_value, a.min_value, a.months) == (None, None, 2.0, 3)


def test_freshness_buckets(spark):
    as_of = dt.date(2027, 1, 1)
    ages = [1, 2, 7, 8, 30, 31]
    rows = [(f"s{a}", "Ene.2020", 1.0, "n", dt.datetime.combine(as_of - dt.timedelta(days=a), dt.time(23, 59))) for a in ages]
    got = {r.series_id: r.status for r in views.freshness(store_frame(spark, rows), as_of).collect()}
    assert [got[f"s{a}"] for a in ages] == ["Actualizado", "Esta semana", "Esta semana", "Este mes", "Este mes", "Desactualizado"]


def test_renamed_series_split_freshness(spark):
    store = store_frame(spark, [("a", "Ene.2020", 1.0, "old"), ("a", "Feb.2020", 1.0, "new"), ("a", "Mar.2020", 1.0, None)])
    assert views.freshness(store, "2027-01-01").count() == 3
    r = views.renamed_series(store).first()
    assert r.n_names == 2 and r.names == ["new", "old"]


def test_outliers_are_strict(spark):
    store = store_frame(spark, [("fx", "Ene.2020", 2.5), ("fx", "Feb.2020", 5.0), ("fx", "Mar.2020", 5.0001),
                                ("fx", "Abr.2020", None), ("other", "Ene.2020", 999.0)])
    rules = spark.createDataFrame([("fx", 2.5, 5.0, T0)], schema.RANGE_RULES)
    assert [r.value for r in views.outliers(store, rules).collect()] == [5.0001]


def test_correlation_guards(spark):
    rows = [("a", f"{m}.2020", float(i)) for i, m in enumerate(MONTHS[:4])]
    rows += [("b", f"{m}.2020", 2.0 * i + 1) for i, m in enumerate(MONTHS[:4])]
    rows += [("a", "Ene.2021", 1.0), ("b", "Ene.2021", 1.0), ("a", "Feb.2021", 1.0), ("b", "Feb.2021", 3.0)]
    got = {r.year: (r.n, r.correlation) for r in views.pair_correlation(store_frame(spark, rows), "a", "b").collect()}
    assert got[2020][0] == 4 and math.isclose(got[2020][1], 1.0)
    assert got[2021] == (2, None)


# ---------------------------------------------------------------- payloads
BODY_OK = '{"config":{"title":"t","series":[{"name":"Serie A","dec":"4"}]},"periods":[{"name":"Ene.2020","values":["3.3784"]},{"name":"Feb.2020","values":["n.d."]},{"name":"Mar.2020","values":["3.5200"]}]}'


def payload_frame(spark, rows):
    """rows: (fetch_id, series_id, http_status, body); copies keep their fetch_id."""
    full = [(f, 1, s, "c", "2020-1", "2020-3", T0, T0 + dt.timedelta(seconds=f), st, b) for f, s, st, b in rows]
    return spark.createDataFrame(full, schema.API_PAYLOADS)


def test_flatten_and_isolate_failures(spark):
    pay = payload_frame(spark, [
        (1, "fx", 200, BODY_OK),
        (1, "fx", 200, BODY_OK),
        (2, "cpi", 200, '{"config":{"series":[]},"periods":[]}'),
        (3, "x", 500, None),
        (4, "y", 200, '{"config": {"series": [{"name": "a"}]}, "periods": [{"name": "Ene.2020", "valu'),
        (5, "z", 200, '{"config": {"series": [{"name": "a"}]}}'),
        (6, "w", 200, "<html>error</html>"),
        (7, "v", 200, '{"periods":[{"name":"Abr.2020","values":[]},{"name":"May.2020"}]}'),
    ])
    flat = payloads.flatten(pay).orderBy("fetch_id", "period_index").collect()
    assert [(r.fetch_id, r.period_index, r.period_label, r.value_text) for r in flat] == [
        (1, 0, "Ene.2020", "3.3784"), (1, 1, "Feb.2020", "n.d."), (1, 2, "Mar.2020", "3.5200"),
        (7, 0, "Abr.2020", None), (7, 1, "May.2020", None),
    ]
    assert flat[0].series_name == "Serie A" and flat[3].series_name is None
    errors = {r.fetch_id: r.error for r in payloads.fetch_errors(pay).collect()}
    assert errors == {3: "http", 4: "json", 5: "no_periods", 6: "json"}
    obs = payloads.observations(pay).orderBy("period_index").collect()
    assert [(r.period_label, r.value) for r in obs] == [("Ene.2020", 3.3784), ("Mar.2020", 3.52)]
    reasons = {(r.fetch_id, r.period_index): r.reason for r in payloads.rejected_rows(payloads.flatten(pay)).collect()}
    assert reasons == {(1, 1): "no_value", (7, 0): "no_value", (7, 1): "no_value"}


# ---------------------------------------------------------------- gates
def batch_frame(spark, rows):
    """rows: (run_id, series_id, period_label, value, landed second)."""
    full = [(run, i, 0, sid, label, value, "n", T0 + dt.timedelta(seconds=sec)) for i, (run, sid, label, value, sec) in enumerate(rows)]
    return spark.createDataFrame(
        full,
        "run_id bigint, fetch_id bigint, period_index int, series_id string, period_label string, value double, series_name string, landed_at timestamp_ntz",
    )


def test_null_gate_threshold(spark):
    one = [(1, "a", None if i == 0 else f"{MONTHS[i]}.2020", 1.0, i) for i in range(10)]
    two = [(2, "a", None if i < 2 else f"{MONTHS[i]}.2020", 1.0, i) for i in range(10)]
    rates = {(r.run_id, r.column_name): r.level for r in quality.null_rates(batch_frame(spark, one + two)).collect()}
    assert rates[(1, "period_label")] == "warning" and rates[(2, "period_label")] == "critical"
    assert rates[(1, "value")] == "ok"


def test_first_arrival_wins_whatever_the_partitioning(spark):
    rows = [(1, "fx", "Ene.2020", 2.0, 5), (1, "fx", "Ene.2020", 1.0, 1), (1, "fx", "Feb.2020", 3.0, 2)]
    batch = batch_frame(spark, rows)
    for parts in (1, 3):
        deduped = quality.deduplicated(batch.repartition(parts))
        assert {r.period_label: r.value for r in deduped.collect()} == {"Ene.2020": 1.0, "Feb.2020": 3.0}
    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    dups = {r.run_id: r.duplicates for r in quality.duplicate_counts(runs, batch).collect()}
    assert dups == {1: 1, 2: 0}
    checks = {(r.run_id, r.check_name): (r.ok, r.n) for r in quality.check_summary(
        runs, batch, spark.createDataFrame([], schema.RANGE_RULES)).collect()}
    assert checks[(1, "duplicates")] == (False, 1) and checks[(2, "structure")] == (True, 0)


def test_scorecard_zero_rows_for_silent_series(spark):
    batch = batch_frame(spark, [(1, "fx", "Oct.2025", 3.37, 1), (1, "fx", "Nov.2025", 3.38, 2), (1, "cpi", "Oct.2025", 999.0, 3)])
    rules = spark.createDataFrame([("fx", 2.5, 5.0, T0), ("cpi", -2.0, 10.0, T0)], schema.RANGE_RULES)
    selected = spark.createDataFrame([(1, "fx", "c"), (1, "cpi", "c"), (1, "rate", "c"), (2, "fx", "c")], "run_id bigint, series_id string, source_code string")
    card = {(r.run_id, r.series_id): r for r in quality.scorecard(selected, quality.deduplicated(batch), rules, batch.select("run_id").distinct()).collect()}
    assert set(card) == {(1, "fx"), (1, "cpi"), (1, "rate")}
    assert (card[(1, "fx")].n_rows, card[(1, "fx")].outliers, card[(1, "fx")].min_value) == (2, 0, 3.37)
    assert card[(1, "cpi")].outliers == 1
    assert (card[(1, "rate")].n_rows, card[(1, "rate")].outliers, card[(1, "rate")].mean_value) == (0, 0, None)


def test_freshness_span_by_label_text(spark):
    store = twelve_months(spark)
    by_date = views.freshness(store, "2027-01-01").first()
    by_label = views.freshness(store, "2027-01-01", order="label").first()
    assert (by_date.first_period, by_date.last_period) == ("Ene.2020", "Dic.2020")
    assert (by_label.first_period, by_label.last_period) == ("Abr.2020", "Sep.2020")
