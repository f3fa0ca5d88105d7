"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: sources are read with these schemas, and empty results
still carry them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROVIDERS = struct(
    ("provider_code", S), ("provider_name", S), ("base_url", S), ("response_format", S)
)

INDICATOR_SERIES = struct(
    ("series_id", S),
    ("source_code", S),
    ("title", S),
    ("provider_code", S),
    ("frequency", S),
    ("unit", S),
    ("decimals", I),
    ("registered_at", TS),
)

RANGE_RULES = struct(("series_id", S), ("lower_bound", D), ("upper_bound", D), ("updated_at", TS))

# The stored fact table as earlier loads left it (no derived columns).
INDICATOR_STORE = struct(
    ("id", L),
    ("series_id", S),
    ("period_label", S),
    ("value", D),
    ("series_name", S),
    ("loaded_at", TS),
)

FETCH_RUNS = struct(
    ("run_id", L),
    ("mode", S),
    ("forced_start", S),
    ("end_period", S),
    ("series_filter", T.ArrayType(S)),
    ("started_at", TS),
    ("triggered_by", S),
)

API_PAYLOADS = struct(
    ("fetch_id", L),
    ("run_id", L),
    ("series_id", S),
    ("source_code", S),
    ("request_start", S),
    ("request_end", S),
    ("requested_at", TS),
    ("landed_at", TS),
    ("http_status", I),
    ("body", S),
)

TABLES = {
    "providers": PROVIDERS,
    "indicator_series": INDICATOR_SERIES,
    "range_rules": RANGE_RULES,
    "indicator_store": INDICATOR_STORE,
    "fetch_runs": FETCH_RUNS,
    "api_payloads": API_PAYLOADS,
}

# Name of the field that receives the text of a body that does not fit BODY.
CORRUPT_FIELD = "_corrupt"

# The JSON document an indicator API returns.
BODY = T.StructType(
    [
        T.StructField(
            "config",
            struct(
                ("title", S),
                ("series", T.ArrayType(struct(("name", S), ("dec", S)))),
            ),
        ),
        T.StructField(
            "periods", T.ArrayType(struct(("name", S), ("values", T.ArrayType(S))))
        ),
        T.StructField(CORRUPT_FIELD, S),
    ]
)

# The engine's store layout: the stored columns, the derived columns and the
# typed period columns; partitioned by ``year``.
STORE = struct(
    ("id", L),
    ("series_id", S),
    ("period_label", S),
    ("value", D),
    ("series_name", S),
    ("pct_change", D),
    ("moving_avg_3", D),
    ("loaded_at", TS),
    ("period_date", DT),
    ("year", I),
)

STORE_COLUMNS = [f.name for f in STORE.fields]

# One clean received observation, as ingest writes it.
OBSERVATIONS = struct(
    ("run_id", L),
    ("fetch_id", L),
    ("period_index", I),
    ("series_id", S),
    ("period_label", S),
    ("period_date", DT),
    ("year", I),
    ("value", D),
    ("series_name", S),
    ("landed_at", TS),
)
