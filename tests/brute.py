"""Plain-Python restatements of the load rules, applied one run or response at a time.

They take the clean observations from the DuckDB reference statement, so
they share no code with the Spark jobs under test.
"""

from __future__ import annotations

import datetime as dt
import re

from compare import duck
from monthfold.plans.ingest import INGEST_PAYLOADS_SQL

API = re.compile(r"[0-9]{4}-([1-9]|1[0-2])")
LABEL = re.compile(r"[A-Za-z]+\.[0-9]{4}")
TOKENS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]


def api_date(text):
    if text is None or not API.fullmatch(text):
        return None
    y, m = text.split("-")
    return dt.date(int(y), int(m), 1)


def label_date(label):
    if label is None or not LABEL.fullmatch(label):
        return None
    tok, year = label.split(".")
    if tok not in TOKENS:
        return None
    return dt.date(int(year), TOKENS.index(tok) + 1, 1)


def observations(data_dir):
    cols, rows = duck(data_dir, INGEST_PAYLOADS_SQL)
    return [dict(zip(cols, r)) for r in rows]


def table(data_dir, name):
    cols, rows = duck(data_dir, f"SELECT * FROM {name}")
    return [dict(zip(cols, r)) for r in rows]


def initial_store(data_dir):
    return {
        (r["series_id"], r["period_label"]): {
            "id": r["id"], "value": r["value"], "series_name": r["series_name"], "loaded_at": r["loaded_at"],
        }
        for r in table(data_dir, "indicator_store")
    }


def first_per_key(rows, key, order, reverse=False):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or (order(r) > order(best[k]) if reverse else order(r) < order(best[k])):
            best[k] = r
    return best


def arrival(r):
    return (r["landed_at"], r["fetch_id"], r["period_index"])


def watermark(store, series):
    dates = [label_date(l) for (s, l) in store if s == series]
    dates = [d for d in dates if d is not None]
    return max(dates) if dates else None


def apply_run(store, run, obs, catalog, load_time):
    """Apply one run in place; return the set of series it touched."""
    fs = run["forced_start"]
    if fs is not None and not API.fullmatch(fs):
        return set()
    hi = api_date(run["end_period"] or "2025-12")
    resumes = fs is None and run["mode"] == "incremental"
    lo = api_date(fs) if fs is not None else (api_date("2020-1") if run["mode"] == "full" else None)
    mine = [o for o in obs if o["run_id"] == run["run_id"] and o["series_id"] in catalog]
    first = first_per_key(mine, lambda r: (r["series_id"], r["period_label"]), arrival)
    marks = {s: watermark(store, s) for s in {k[0] for k in first}}
    batch = {}
    for k, r in first.items():
        d = r["period_date"]
        if hi is None or d > hi or (lo is not None and d < lo):
            continue
        if resumes and marks[k[0]] is not None and d <= marks[k[0]]:
            continue
        batch[k] = r
    return merge(store, batch, load_time)


def merge(store, batch, load_time):
    """Merge a batch in place; return the set of series it touched."""
    for k, r in batch.items():
        if k in store:
            store[k]["value"] = r["value"]
            store[k]["loaded_at"] = load_time
        else:
            store[k] = {"id": None, "value": r["value"], "series_name": r["series_name"], "loaded_at": load_time}
    return {k[0] for k in batch}


def derived(store, touched):
    """pct_change and moving_avg_3 for touched series over valid rows; NULL elsewhere."""
    out = {}
    by_series = {}
    for (s, l), row in store.items():
        out[(s, l)] = (None, None)
        d = label_date(l)
        if s in touched and d is not None:
            by_series.setdefault(s, []).append((d, l, row["value"]))
    for s, rows in by_series.items():
        rows.sort()
        for i, (_, l, v) in enumerate(rows):
            prev = rows[i - 1][2] if i > 0 else None
            pct = None if prev is None or prev == 0 or v is None else (v / prev - 1) * 100
            window = [x[2] for x in rows[max(0, i - 2): i + 1] if x[2] is not None]
            out[(s, l)] = (pct, sum(window) / len(window) if window else None)
    return out


def result_rows(store, touched):
    der = derived(store, touched)
    rows = []
    for (s, l), r in store.items():
        d = label_date(l)
        rows.append(
            (s, l, d, d.year if d else None, r["value"], r["series_name"], der[(s, l)][0], der[(s, l)][1], r["loaded_at"])
        )
    return rows


def replay(data_dir, runs=None, load_time=None):
    """The store after applying ``runs`` (default: all, in order) one by one."""
    store = initial_store(data_dir)
    obs = observations(data_dir)
    catalog = {r["series_id"] for r in table(data_dir, "indicator_series")}
    all_runs = sorted(table(data_dir, "fetch_runs"), key=lambda r: (r["started_at"], r["run_id"]))
    touched = set()
    for run in runs or all_runs:
        touched |= apply_run(store, run, obs, catalog, load_time or run["started_at"])
    return result_rows(store, touched)


def backfill(data_dir, start, end, load_time):
    """The store after taking the latest arrival of every key from ``start`` to ``end``."""
    store = initial_store(data_dir)
    rows = [o for o in observations(data_dir) if api_date(start) <= o["period_date"] <= api_date(end)]
    batch = first_per_key(rows, lambda r: (r["series_id"], r["period_label"]), arrival, reverse=True)
    return result_rows(store, merge(store, batch, load_time))


def enriched(data_dir):
    """Value, derived columns and origin of every valid row of the series that received data."""
    batch = first_per_key(observations(data_dir), lambda r: (r["series_id"], r["period_label"]), arrival)
    store = initial_store(data_dir)
    touched = merge(store, batch, None)
    found = derived(store, touched)
    return {
        k: (label_date(k[1]), r["value"], *found[k], "batch" if k in batch else "store")
        for k, r in store.items()
        if k[0] in touched and label_date(k[1])
    }


def stream(data_dir):
    """The store after applying every response alone, in landing order."""
    store = initial_store(data_dir)
    obs = observations(data_dir)
    by_fetch = {}
    for o in obs:
        by_fetch.setdefault((o["landed_at"], o["fetch_id"]), []).append(o)
    touched = set()
    for order in sorted(by_fetch):
        first = first_per_key(by_fetch[order], lambda r: (r["series_id"], r["period_label"]), arrival)
        for k, r in first.items():
            if k in store:
                store[k]["value"] = r["value"]
                store[k]["loaded_at"] = r["landed_at"]
            else:
                store[k] = {"id": None, "value": r["value"], "series_name": r["series_name"], "loaded_at": r["landed_at"]}
            touched.add(k[0])
    return result_rows(store, touched)
