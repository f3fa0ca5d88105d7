"""Shared pieces of the DuckDB reference SQL that states what several jobs return.

The reference statements are independent restatements of the jobs in plain
SQL over the input tables registered as views under their names; tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from monthfold.functions.periods import MONTH_NAMES, MONTH_TOKENS


def sql_list(items) -> str:
    return "[" + ", ".join("'" + i + "'" for i in items) + "]"


TOKENS = sql_list(MONTH_TOKENS)
NAMES = sql_list(MONTH_NAMES)


def month_no(label: str) -> str:
    """Month number of a valid label, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({label}, '[A-Za-z]+\\.[0-9]{{4}}') "
        f"THEN nullif(coalesce(list_position({TOKENS}, split_part({label}, '.', 1)), 0), 0) END"
    )


def label_error(label: str) -> str:
    return (
        f"CASE WHEN {label} IS NULL OR NOT regexp_full_match({label}, '[A-Za-z]+\\.[0-9]{{4}}') THEN 'bad_format' "
        f"WHEN coalesce(list_position({TOKENS}, split_part({label}, '.', 1)), 0) = 0 THEN 'unknown_month' END"
    )


def parsed(table: str, name: str = "parsed") -> str:
    """CTE text adding period_date and year to a table with a period_label column."""
    return (
        f"{name}_m AS (SELECT *, {month_no('period_label')} AS _month FROM {table}), "
        f"{name} AS (SELECT * EXCLUDE (_month), "
        f"make_date(CAST(CASE WHEN _month IS NOT NULL THEN split_part(period_label, '.', 2) END AS INTEGER), _month, 1) AS period_date, "
        f"CAST(year(make_date(CAST(CASE WHEN _month IS NOT NULL THEN split_part(period_label, '.', 2) END AS INTEGER), _month, 1)) AS INTEGER) AS year "
        f"FROM {name}_m)"
    )


def api_date(text: str) -> str:
    """First day of a valid ``YYYY-M`` month text, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-([1-9]|1[0-2])') THEN "
        f"make_date(CAST(split_part({text}, '-', 1) AS INTEGER), CAST(split_part({text}, '-', 2) AS INTEGER), 1) END"
    )


def date_label(d: str) -> str:
    return f"{TOKENS}[month({d})] || '.' || lpad(CAST(year({d}) AS VARCHAR), 4, '0')"


def date_api(d: str) -> str:
    return f"CAST(year({d}) AS VARCHAR) || '-' || CAST(month({d}) AS VARCHAR)"


def clean_number(text: str) -> str:
    """The value cleaning rule: strip, commas to points, strict number text, finite."""
    t = f"replace(regexp_replace({text}, '^\\s+|\\s+$', '', 'g'), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


# Landed responses, each fetch_id once, classified; then one row per period.
RESPONSES = (
    "resp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id) AS _n FROM api_payloads) WHERE _n = 1), "
    "classified AS (SELECT *, CASE WHEN http_status <> 200 THEN 'http' "
    "WHEN body IS NULL OR NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'json' "
    "WHEN json_type(body::JSON, '$.periods') IS DISTINCT FROM 'ARRAY' THEN 'no_periods' END AS error FROM resp), "
    "usable AS (SELECT * FROM classified WHERE error IS NULL), "
    "flat AS (SELECT u.run_id, u.fetch_id, u.series_id, u.landed_at, "
    "json_extract_string(u.body, '$.config.series[0].name') AS series_name, "
    "CAST(i.idx AS INTEGER) AS period_index, "
    "json_extract_string(u.body, '$.periods[' || i.idx || '].name') AS period_label, "
    "json_extract_string(u.body, '$.periods[' || i.idx || '].values[0]') AS value_text "
    "FROM usable u, LATERAL (SELECT unnest(range(CAST(json_array_length(u.body, '$.periods') AS BIGINT))) AS idx) i)"
)

CLEANED = f"cleaned AS (SELECT *, {clean_number('value_text')} AS value FROM flat)"

OBSERVATIONS = (
    f"{RESPONSES}, {CLEANED}, "
    f"obs_in AS (SELECT * FROM cleaned WHERE value IS NOT NULL), "
    f"{parsed('obs_in', 'obs_p')}, "
    f"obs AS (SELECT * FROM obs_p WHERE period_date IS NOT NULL)"
)
