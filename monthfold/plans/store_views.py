"""Jobs over the stored fact table and the catalog tables.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions import periods
from monthfold.operators import patterns, views, windows
from monthfold.plans.sql_parts import NAMES, date_api, date_label, label_error, parsed
from monthfold.sources.tables import read_table

# The evaluation date of the freshness view.
FRESHNESS_AS_OF = "2027-01-01"


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_store")


def long_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.long_facts(_store(spark, data_dir))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.calendar(_store(spark, data_dir))


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.pivot_wide(_store(spark, data_dir))


def annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.annual_stats(_store(spark, data_dir))


def label_order_annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.label_order_annual_stats(_store(spark, data_dir))


def series_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.series_pair(_store(spark, data_dir))


def series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.series_lags(_store(spark, data_dir))


def trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.trend(_store(spark, data_dir))


def drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.drop_alerts(_store(spark, data_dir))


def outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.outliers(_store(spark, data_dir), read_table(spark, data_dir, "range_rules"))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.freshness(_store(spark, data_dir), FRESHNESS_AS_OF)


def watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.watermarks(_store(spark, data_dir))


def label_order_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.label_order_watermarks(_store(spark, data_dir))


def next_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.next_periods(read_table(spark, data_dir, "indicator_series"), _store(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.series_gaps(_store(spark, data_dir))


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.store_audit(_store(spark, data_dir), read_table(spark, data_dir, "indicator_series"))


def renamed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.renamed_series(_store(spark, data_dir))


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.pair_correlation(_store(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.catalog_coverage(
        read_table(spark, data_dir, "providers"),
        read_table(spark, data_dir, "indicator_series"),
        read_table(spark, data_dir, "range_rules"),
        _store(spark, data_dir),
    )


def rules_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.rules_check(
        read_table(spark, data_dir, "range_rules"), read_table(spark, data_dir, "indicator_series")
    )


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = windows.with_pct_change(views.valid_rows(_store(spark, data_dir)))
    return rows.select("series_id", "period_label", "period_date", "value", "pct_change")


def moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = windows.with_moving_avg(views.valid_rows(_store(spark, data_dir)))
    return rows.select("series_id", "period_label", "period_date", "value", "moving_avg_3")


def label_order_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = windows.with_derived(_store(spark, data_dir), order="label")
    return rows.select("series_id", "period_label", "value", "pct_change", "moving_avg_3")


def seasonal_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.seasonal_adjust(_store(spark, data_dir))


def lead_lag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.lead_lag(_store(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.forecast(_store(spark, data_dir))


def normalize_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label of the store and of received data, parsed."""
    from monthfold.sources import payloads

    stored = _store(spark, data_dir).select("period_label")
    received = payloads.flatten(read_table(spark, data_dir, "api_payloads"), copies=True).select("period_label")
    labels = stored.unionByName(received).filter(F.col("period_label").isNotNull()).distinct()
    label = F.col("period_label")
    return labels.select(
        "period_label",
        periods.label_year(label).alias("year"),
        periods.label_month(label).alias("month"),
        periods.label_date(label).alias("period_date"),
        periods.label_error(label).alias("error"),
    )


def label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request or run month text, turned into a store label."""
    pay = read_table(spark, data_dir, "api_payloads")
    runs = read_table(spark, data_dir, "fetch_runs")
    texts = (
        pay.select(F.col("request_start").alias("api_period"))
        .unionByName(pay.select(F.col("request_end").alias("api_period")))
        .unionByName(runs.select(F.col("forced_start").alias("api_period")))
        .unionByName(runs.select(F.col("end_period").alias("api_period")))
        .filter(F.col("api_period").isNotNull())
        .distinct()
    )
    return texts.select("api_period", periods.api_label(F.col("api_period")).alias("label"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables, stating what the jobs above return.

_VALID = f"WITH {parsed('indicator_store')}, v AS (SELECT * FROM parsed WHERE period_date IS NOT NULL) "

LONG_FACTS_SQL = (
    f"WITH {parsed('indicator_store')} "
    "SELECT id, series_id, period_label, period_date, year, value, series_name, loaded_at FROM parsed"
)

CALENDAR_SQL = (
    f"WITH labels AS (SELECT DISTINCT period_label FROM indicator_store), {parsed('labels')} "
    f"SELECT period_label, period_date, year, CAST(month(period_date) AS INTEGER) AS month, "
    f"{NAMES}[month(period_date)] AS month_name, CAST(year * 100 + month(period_date) AS INTEGER) AS yyyymm "
    "FROM parsed WHERE period_date IS NOT NULL"
)

PIVOT_WIDE_SQL = (
    _VALID
    + "SELECT period_label, period_date, year, "
    + ", ".join(f"max(value) FILTER (WHERE series_id = '{s}') AS {s}" for s in views.CORE_SERIES)
    + " FROM v GROUP BY period_label, period_date, year"
)

_ANNUAL_AGGS = (
    "count(*) AS months, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, "
    "stddev_samp(value) AS stddev_value, "
)

ANNUAL_STATS_SQL = (
    _VALID
    + f"SELECT series_id, year, {_ANNUAL_AGGS} arg_min_null(value, period_date) AS open_value, "
    "arg_max_null(value, period_date) AS close_value FROM v GROUP BY series_id, year"
)

LABEL_ORDER_ANNUAL_STATS_SQL = (
    "WITH y AS (SELECT *, CAST(right(period_label, 4) AS INTEGER) AS year FROM indicator_store "
    "WHERE regexp_matches(period_label, '[0-9]{4}$')) "
    f"SELECT series_id, year, {_ANNUAL_AGGS} arg_min_null(value, period_label) AS open_value, "
    "arg_max_null(value, period_label) AS close_value FROM y GROUP BY series_id, year"
)


def _side_sql(series: str, tag: str) -> str:
    return (
        f"{tag} AS (SELECT period_label, period_date, value, lag(value, 1) OVER w AS l1, lag(value, 3) OVER w AS l3 "
        f"FROM v WHERE series_id = '{series}' WINDOW w AS (ORDER BY period_date))"
    )


SERIES_PAIR_SQL = (
    _VALID.rstrip() + ", " + _side_sql(views.PAIR_A, "a") + ", " + _side_sql(views.PAIR_B, "b") + " "
    "SELECT coalesce(a.period_label, b.period_label) AS period_label, coalesce(a.period_date, b.period_date) AS period_date, "
    "a.value AS value_a, b.value AS value_b, a.l1 AS lag1_a, a.l3 AS lag3_a, b.l1 AS lag1_b, b.l3 AS lag3_b "
    "FROM a FULL OUTER JOIN b ON a.period_label = b.period_label"
)

SERIES_LAGS_SQL = (
    _VALID
    + "SELECT series_id, period_label, period_date, value, lag(value, 1) OVER w AS lag_1, lag(value, 3) OVER w AS lag_3 "
    "FROM v WINDOW w AS (PARTITION BY series_id ORDER BY period_date)"
)

TREND_SQL = (
    _VALID.rstrip()
    + ", t AS (SELECT series_id, period_label, period_date, value, lag(value) OVER w AS prev, "
    "avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS moving_avg_12 "
    "FROM v WINDOW w AS (PARTITION BY series_id ORDER BY period_date)), "
    "p AS (SELECT *, CASE WHEN prev IS NULL OR prev = 0 OR value IS NULL THEN NULL ELSE (value - prev) / prev * 100 END AS pct_change_mom FROM t) "
    "SELECT series_id, period_label, period_date, value, value - prev AS abs_change, pct_change_mom, moving_avg_12, "
    "CAST(CASE WHEN pct_change_mom < -5 THEN 1 ELSE 0 END AS INTEGER) AS drop_alert FROM p"
)

DROP_ALERTS_SQL = (
    "SELECT series_id, period_label, period_date, value, pct_change_mom FROM ("
    + TREND_SQL
    + ") WHERE pct_change_mom < -5"
)

OUTLIERS_SQL = (
    f"WITH {parsed('indicator_store')} "
    "SELECT p.id, p.series_id, p.period_label, p.period_date, p.value, p.series_name, r.lower_bound, r.upper_bound "
    "FROM parsed p JOIN range_rules r ON p.series_id = r.series_id WHERE p.value < r.lower_bound OR p.value > r.upper_bound"
)

FRESHNESS_SQL = (
    f"WITH {parsed('indicator_store')}, g AS (SELECT series_id, series_name, count(*) AS n_rows, "
    "arg_min(period_label, period_date) FILTER (WHERE period_date IS NOT NULL) AS first_period, "
    "arg_max(period_label, period_date) FILTER (WHERE period_date IS NOT NULL) AS last_period, "
    "max(loaded_at) AS last_loaded_at FROM parsed GROUP BY series_id, series_name), "
    f"a AS (SELECT *, CAST(DATE '{FRESHNESS_AS_OF}' - CAST(last_loaded_at AS DATE) AS INTEGER) AS age_days FROM g) "
    "SELECT *, CASE WHEN age_days <= 1 THEN 'Actualizado' WHEN age_days <= 7 THEN 'Esta semana' "
    "WHEN age_days <= 30 THEN 'Este mes' ELSE 'Desactualizado' END AS status FROM a"
)

WATERMARKS_SQL = (
    _VALID
    + "SELECT series_id, arg_max(period_label, period_date) AS last_period_label, max(period_date) AS last_period_date "
    "FROM v GROUP BY series_id"
)

LABEL_ORDER_WATERMARKS_SQL = "SELECT series_id, max(period_label) AS last_period_label FROM indicator_store GROUP BY series_id"

NEXT_PERIODS_SQL = (
    _VALID.rstrip()
    + ", m AS (SELECT series_id, max(period_date) AS d FROM v GROUP BY series_id) "
    f"SELECT c.series_id, coalesce({date_api('CAST(m.d + INTERVAL 1 MONTH AS DATE)')}, '2020-1') AS next_period "
    "FROM indicator_series c LEFT JOIN m ON c.series_id = m.series_id"
)

SERIES_GAPS_SQL = (
    _VALID.rstrip()
    + ", present AS (SELECT DISTINCT series_id, period_date FROM v), "
    "span AS (SELECT series_id, min(period_date) AS lo, max(period_date) AS hi FROM present GROUP BY series_id), "
    "months AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period_date FROM span) "
    f"SELECT m.series_id, {date_label('m.period_date')} AS period_label, m.period_date "
    "FROM months m ANTI JOIN present p ON m.series_id = p.series_id AND m.period_date = p.period_date"
)

STORE_AUDIT_SQL = (
    "WITH s AS (SELECT s.*, c.series_id IS NULL AS unknown FROM indicator_store s "
    "LEFT JOIN (SELECT DISTINCT series_id FROM indicator_series) c ON s.series_id = c.series_id) "
    f"SELECT id, series_id, period_label, {label_error('period_label')} AS problem FROM s WHERE {label_error('period_label')} IS NOT NULL "
    "UNION ALL SELECT id, series_id, period_label, 'null_value' FROM s WHERE value IS NULL "
    "UNION ALL SELECT id, series_id, period_label, 'null_name' FROM s WHERE series_name IS NULL "
    "UNION ALL SELECT id, series_id, period_label, 'unknown_series' FROM s WHERE unknown"
)

RENAMED_SERIES_SQL = (
    "SELECT series_id, count(DISTINCT series_name) AS n_names, list_sort(list(DISTINCT series_name)) AS names "
    "FROM indicator_store WHERE series_name IS NOT NULL GROUP BY series_id HAVING count(DISTINCT series_name) >= 2"
)

PAIR_CORRELATION_SQL = (
    _VALID.rstrip()
    + f", a AS (SELECT period_label, year, value FROM v WHERE series_id = '{views.PAIR_A}'), "
    f"b AS (SELECT period_label, year, value FROM v WHERE series_id = '{views.PAIR_B}'), "
    "years AS (SELECT year FROM a UNION SELECT year FROM b), "
    "both_ AS (SELECT a.year, a.value AS x, b.value AS y FROM a JOIN b ON a.period_label = b.period_label "
    "WHERE a.value IS NOT NULL AND b.value IS NOT NULL), "
    "s AS (SELECT year, count(*) AS n, corr(x, y) AS c, min(x) < max(x) AND min(y) < max(y) AS varies FROM both_ GROUP BY year) "
    "SELECT years.year, coalesce(s.n, 0) AS n, CASE WHEN s.n >= 2 AND s.varies THEN greatest(-1.0, least(1.0, s.c)) END AS correlation "
    "FROM years LEFT JOIN s ON years.year = s.year"
)

CATALOG_COVERAGE_SQL = (
    "WITH st AS (SELECT series_id, count(*) AS n FROM indicator_store GROUP BY series_id), "
    "c AS (SELECT c.provider_code, r.series_id IS NOT NULL AS ruled, st.n FROM indicator_series c "
    "LEFT JOIN (SELECT DISTINCT series_id FROM range_rules) r ON c.series_id = r.series_id "
    "LEFT JOIN st ON c.series_id = st.series_id), "
    "g AS (SELECT provider_code, count(*) AS series, count(*) FILTER (WHERE ruled) AS with_rule, "
    "count(n) AS stored_series, coalesce(sum(n), 0) AS stored_rows FROM c GROUP BY provider_code) "
    "SELECT p.provider_code, coalesce(g.series, 0) AS series, coalesce(g.with_rule, 0) AS with_rule, "
    "coalesce(g.stored_series, 0) AS stored_series, CAST(coalesce(g.stored_rows, 0) AS BIGINT) AS stored_rows "
    "FROM providers p LEFT JOIN g ON p.provider_code = g.provider_code"
)

RULES_CHECK_SQL = (
    "SELECT series_id, 'orphan_rule' AS problem FROM range_rules WHERE series_id NOT IN (SELECT series_id FROM indicator_series) "
    "UNION ALL SELECT series_id, 'no_rule' FROM indicator_series WHERE series_id NOT IN (SELECT series_id FROM range_rules) "
    "UNION ALL SELECT series_id, 'inverted' FROM range_rules WHERE lower_bound > upper_bound"
)

PCT_CHANGE_SQL = (
    _VALID
    + "SELECT series_id, period_label, period_date, value, "
    "CASE WHEN p IS NULL OR p = 0 OR value IS NULL THEN NULL ELSE (value / p - 1) * 100 END AS pct_change "
    "FROM (SELECT *, lag(value) OVER (PARTITION BY series_id ORDER BY period_date) AS p FROM v)"
)

MOVING_AVG_SQL = (
    _VALID
    + "SELECT series_id, period_label, period_date, value, "
    "avg(value) OVER (PARTITION BY series_id ORDER BY period_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3 FROM v"
)

LABEL_ORDER_ENRICH_SQL = (
    "SELECT series_id, period_label, value, "
    "CASE WHEN p IS NULL OR p = 0 OR value IS NULL THEN NULL ELSE (value / p - 1) * 100 END AS pct_change, moving_avg_3 "
    "FROM (SELECT *, lag(value) OVER w AS p, avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3 "
    "FROM indicator_store WINDOW w AS (PARTITION BY series_id ORDER BY period_label))"
)

SEASONAL_ADJUST_SQL = f"""
WITH {parsed('indicator_store')},
v AS (SELECT series_id, period_label, period_date, value FROM parsed WHERE period_date IS NOT NULL AND value IS NOT NULL),
around AS (
    SELECT a.series_id, a.period_date, count(*) AS n,
           sum(b.value * CASE WHEN abs(datediff('month', a.period_date, b.period_date)) = 6 THEN 0.5 ELSE 1 END) / 12 AS mean
    FROM v a JOIN v b ON a.series_id = b.series_id AND abs(datediff('month', a.period_date, b.period_date)) <= 6
    GROUP BY ALL
),
t AS (SELECT v.*, CASE WHEN n = 13 THEN mean END AS trend FROM v JOIN around USING (series_id, period_date)),
medians AS (SELECT series_id, month(period_date) AS m, median(value - trend) AS d FROM t GROUP BY ALL),
levels AS (SELECT series_id, avg(d) AS level FROM medians GROUP BY ALL HAVING count(d) = 12)
SELECT t.series_id, period_label, period_date, value, trend, value - (d - level) AS adjusted
FROM t LEFT JOIN medians ON medians.series_id = t.series_id AND m = month(period_date)
LEFT JOIN levels ON levels.series_id = t.series_id
"""

LEAD_LAG_SCAN_SQL = f"""
WITH {parsed('indicator_store')},
v AS (SELECT * FROM parsed WHERE period_date IS NOT NULL),
y AS (SELECT period_date AS month, value AS y FROM v WHERE series_id = 'cpi_headline_monthly' AND value IS NOT NULL),
c AS (SELECT series_id, period_date, value, lag(value) OVER (PARTITION BY series_id ORDER BY period_date) AS before FROM v),
x AS (SELECT series_id, period_date, round((value / before - 1) * 100, 6) AS x FROM c
      WHERE series_id <> 'cpi_headline_monthly' AND value IS NOT NULL AND before <> 0),
p AS (SELECT series_id, k, x, y FROM x, range(13) r(k), y WHERE month = period_date + to_months(CAST(k AS INTEGER))),
r AS (SELECT *,
      rank() OVER (PARTITION BY series_id, k ORDER BY x) + count(*) OVER (PARTITION BY series_id, k, x) / 2.0 AS rx,
      rank() OVER (PARTITION BY series_id, k ORDER BY y) + count(*) OVER (PARTITION BY series_id, k, y) / 2.0 AS ry FROM p),
g AS (SELECT series_id, k, corr(rx, ry) AS correlation, count(*) AS n FROM r GROUP BY ALL
      HAVING count(*) >= 24 AND min(x) < max(x) AND min(y) < max(y)),
top AS (SELECT *, max(abs(correlation)) OVER (PARTITION BY series_id) AS best FROM g)
SELECT series_id, CAST(min(k) AS INTEGER) AS lag_months, arg_min(correlation, k) AS correlation, arg_min(n, k) AS n
FROM top WHERE abs(correlation) >= best - 1e-9 GROUP BY series_id
"""
