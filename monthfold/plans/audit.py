"""Per-run gates, statistics and the run report, for every logged run at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators import quality, runs as run_ops
from monthfold.plans.ingest import DEDUPE_CARRY, received_batch, with_numbers
from monthfold.plans.sql_parts import CLEANED, OBSERVATIONS, RESPONSES, api_date, parsed
from monthfold.session import new_workspace
from monthfold.sources import payloads
from monthfold.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "fetch_runs"), read_table(spark, data_dir, "api_payloads")


def received_summary(pay: DataFrame, path: str | None = None) -> DataFrame:
    """The summary of every run's batch, as a work table that several gates read.

    Only rows of responses that share their run and series with another are
    shuffled for it; the others go from the parse to the table.
    """
    spark = pay.sparkSession
    single, shared = payloads.flatten_by_run(pay)
    # Grouping turns a negative zero into zero, so rows that aren't grouped must do the same.
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    rows = with_numbers(single).withColumns({"value": value, "n": F.lit(1).cast("bigint")}).unionByName(
        quality.summary(with_numbers(shared)).withColumn("alone", F.lit(False))
    )
    path = path or f"{new_workspace(spark, 'gates')}/summary"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, pay = _inputs(spark, data_dir)
    return quality.structure_check(runs, received_batch(pay))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pay = _inputs(spark, data_dir)
    return quality.null_rates(received_batch(pay))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, pay = _inputs(spark, data_dir)
    single, shared = payloads.flatten_by_run(pay)
    batch = with_numbers(single).unionByName(with_numbers(shared.withColumn("alone", F.lit(False))))
    return quality.duplicate_counts(runs, batch)


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, pay = _inputs(spark, data_dir)
    return quality.check_summary(runs, received_summary(pay), read_table(spark, data_dir, "range_rules"))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pay = _inputs(spark, data_dir)
    deduped = quality.deduplicated(received_summary(pay))
    return quality.range_check(deduped, read_table(spark, data_dir, "range_rules"))


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pay = _inputs(spark, data_dir)
    return quality.series_stats(quality.deduplicated(received_summary(pay)))


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "fetch_runs")
    return run_ops.select_series(runs, read_table(spark, data_dir, "indicator_series"))


def request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.request_ranges(
        read_table(spark, data_dir, "fetch_runs"),
        read_table(spark, data_dir, "indicator_series"),
        read_table(spark, data_dir, "providers"),
        read_table(spark, data_dir, "indicator_store"),
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, pay = _inputs(spark, data_dir)
    batch = received_summary(pay)
    selected = run_ops.select_series(runs, read_table(spark, data_dir, "indicator_series"))
    nonempty = batch.select("run_id").distinct()
    return quality.scorecard(
        selected, quality.deduplicated(batch), read_table(spark, data_dir, "range_rules"), nonempty
    )


def validate_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """De-duplicated rows of the runs that pass; every finding is kept under ``out_dir``."""
    runs, pay = _inputs(spark, data_dir)
    folder = out_dir or new_workspace(spark, "validation")
    batch = received_summary(pay, f"{folder}/batch")
    quality.findings(runs, batch, read_table(spark, data_dir, "range_rules")).write.parquet(f"{folder}/findings")
    out = quality.validate(runs, batch)
    return out.select("run_id", "fetch_id", "period_index", "series_id", "period_label", "value", "series_name")


def gate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gate finding per run with severity critical, warning or info."""
    runs, pay = _inputs(spark, data_dir)
    return quality.findings(runs, received_summary(pay), read_table(spark, data_dir, "range_rules"))


def _status(runs: DataFrame, pay: DataFrame) -> DataFrame:
    return run_ops.run_status(runs, pay, payloads.fetch_errors(pay))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, pay = _inputs(spark, data_dir)
    return _status(runs, pay)


def fetch_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests of every run that are worth sending again."""
    return run_ops.retry_plan(
        payloads.classify(read_table(spark, data_dir, "api_payloads")),
        read_table(spark, data_dir, "indicator_series"),
        read_table(spark, data_dir, "providers"),
    )


def loaded_batches(pay: DataFrame) -> DataFrame:
    """Per run: its clean observations, first arrival per (series, period)."""
    obs = payloads.observations(pay, copies=True)
    return quality.first_arrival(obs, ["run_id", "series_id", "period_label"], DEDUPE_CARRY)


def _batch_totals(runs: DataFrame, pay: DataFrame, rules: DataFrame) -> DataFrame:
    flagged = quality.with_outlier_flag(loaded_batches(pay), rules)
    totals = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("series_id").alias("series"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
    )
    return runs.select("run_id").join(totals, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "series", "outliers")]
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, pay = _inputs(spark, data_dir)
    totals = _batch_totals(runs, pay, read_table(spark, data_dir, "range_rules"))
    status = _status(runs, pay)
    return totals.join(status, "run_id").select(
        "run_id", "n_rows", "series", "outliers", F.col("failed_fetches").alias("errors"), "status"
    )


def missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, pay = _inputs(spark, data_dir)
    selected = run_ops.select_series(runs, read_table(spark, data_dir, "indicator_series"))
    arrived = payloads.observations(pay, copies=True).select("run_id", "series_id").distinct()
    return selected.join(arrived, ["run_id", "series_id"], "left_anti").select("run_id", "series_id")


def audit_runs(runs: DataFrame, pay: DataFrame, rules: DataFrame) -> DataFrame:
    """One report row per run: status, volumes, duplicates and outliers."""
    totals = _batch_totals(runs, pay, rules)
    status = _status(runs, pay)
    dups = quality.duplicate_counts(runs, received_batch(pay))
    return (
        runs.select("run_id", "mode", "started_at")
        .join(status, "run_id")
        .join(totals, "run_id")
        .join(dups, "run_id")
        .select(
            "run_id", "mode", "started_at", "status", "fetches", "failed_fetches", "n_rows",
            "series", "duplicates", "outliers",
        )
    )


def write_audit(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Append the run report and its detail tables under ``out_dir``.

    ``runs`` holds one row per run; ``scorecard``, ``checks``, ``outliers`` and
    ``errors`` the per-run details.  Responses are parsed once into a work
    table of raw period rows that every report reads.  Report tables are
    appended, as an audit log is.
    """
    runs, pay = _inputs(spark, data_dir)
    rules = read_table(spark, data_dir, "range_rules")
    catalog = read_table(spark, data_dir, "indicator_series")
    flat_path = f"{out_dir}/_work/flat"
    single, shared = payloads.flatten_by_run(pay)
    single.unionByName(shared.withColumn("alone", F.lit(False))).write.mode("overwrite").parquet(flat_path)
    flat = spark.read.parquet(flat_path)
    batch = with_numbers(flat)
    loaded = quality.first_arrival(
        payloads.observations_from_flat(flat.where(~F.col("alone"))), ["run_id", "series_id", "period_label"], DEDUPE_CARRY
    )
    loaded = payloads.observations_from_flat(flat.where("alone")).select(*loaded.columns).unionByName(loaded)
    errors_path = f"{out_dir}/_work/errors"
    payloads.fetch_errors(pay).write.mode("overwrite").parquet(errors_path)
    errors = spark.read.parquet(errors_path)
    deduped = quality.deduplicated(batch)
    tables = {
        "runs": audit_rows(runs, pay, errors, loaded, batch, rules),
        "scorecard": quality.scorecard(
            run_ops.select_series(runs, catalog), deduped, rules, batch.select("run_id").distinct()
        ),
        "checks": quality.check_summary(runs, batch, rules),
        "outliers": quality.range_check(deduped, rules),
        "errors": errors,
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("append").parquet(paths[name])
    return paths


def audit_rows(runs, pay, errors, loaded, batch, rules) -> DataFrame:
    """Run report rows from already parsed responses."""
    flagged = quality.with_outlier_flag(loaded, rules)
    totals = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("series_id").alias("series"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
    )
    status = run_ops.run_status(runs, pay.select("run_id", "fetch_id"), errors)
    dups = quality.duplicate_counts(runs, batch)
    return (
        runs.select("run_id", "mode", "started_at")
        .join(status, "run_id")
        .join(totals, "run_id", "left")
        .join(dups, "run_id")
        .select(
            "run_id", "mode", "started_at", "status", "fetches", "failed_fetches",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "series")],
            "duplicates",
            F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
        )
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run report for every logged run and read back its run rows."""
    paths = write_audit(spark, data_dir, new_workspace(spark, "audit"))
    return spark.read.parquet(paths["runs"])


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables, stating what the jobs above return.

_BATCH = f"{RESPONSES}, {CLEANED}, batch AS (SELECT * FROM cleaned WHERE value IS NOT NULL)"
_DEDUPED = (
    f"{_BATCH}, dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, series_id, period_label "
    "ORDER BY landed_at, fetch_id, period_index) AS _n FROM batch) WHERE _n = 1)"
)
_OUT = "(value < r.lower_bound OR value > r.upper_bound)"

STRUCTURE_CHECK_SQL = (
    f"WITH {_BATCH}, c AS (SELECT run_id, count(*) AS n, count(DISTINCT series_id) AS s FROM batch GROUP BY run_id) "
    "SELECT f.run_id, coalesce(c.n, 0) AS n_rows, coalesce(c.s, 0) AS series, coalesce(c.n, 0) = 0 AS critical, "
    "CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty' END AS reason FROM fetch_runs f LEFT JOIN c ON f.run_id = c.run_id"
)

NULL_RATES_SQL = (
    f"WITH {_BATCH}, c AS (SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE series_id IS NULL) AS a, "
    "count(*) FILTER (WHERE period_label IS NULL) AS b, count(*) FILTER (WHERE value IS NULL) AS v FROM batch GROUP BY run_id), "
    "u AS (SELECT run_id, 'series_id' AS column_name, a AS nulls, n_rows FROM c UNION ALL "
    "SELECT run_id, 'period_label', b, n_rows FROM c UNION ALL SELECT run_id, 'value', v, n_rows FROM c) "
    "SELECT run_id, column_name, nulls, n_rows, nulls / n_rows AS share, "
    "CASE WHEN nulls = 0 THEN 'ok' WHEN nulls / n_rows <= 0.10 THEN 'warning' ELSE 'critical' END AS level FROM u"
)

DUPLICATE_COUNTS_SQL = (
    f"WITH {_BATCH}, c AS (SELECT run_id, count(*) - count(DISTINCT {{'s': series_id, 'p': period_label}}) AS d "
    "FROM batch GROUP BY run_id) "
    "SELECT f.run_id, coalesce(c.d, 0) AS duplicates FROM fetch_runs f LEFT JOIN c ON f.run_id = c.run_id"
)

RANGE_CHECK_SQL = (
    f"WITH {_DEDUPED} SELECT dd.run_id, dd.series_id, dd.period_label, dd.value, r.lower_bound, r.upper_bound "
    f"FROM dd JOIN range_rules r ON dd.series_id = r.series_id WHERE {_OUT}"
)

SERIES_STATS_SQL = (
    f"WITH {_DEDUPED} SELECT run_id, series_id, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value, "
    "avg(value) AS mean_value FROM dd GROUP BY run_id, series_id"
)

CHECK_SUMMARY_SQL = (
    f"WITH {_BATCH}, c AS (SELECT b.run_id, count(*) AS n, count(*) FILTER (WHERE b.value IS NULL) AS nn, "
    "count(*) - count(DISTINCT {'s': b.series_id, 'p': b.period_label}) AS d, "
    f"count(*) FILTER (WHERE {_OUT.replace('value', 'b.value').replace('r.lower_bound', 'r.lower_bound')}) AS o "
    "FROM batch b LEFT JOIN range_rules r ON b.series_id = r.series_id GROUP BY b.run_id), "
    "w AS (SELECT f.run_id, coalesce(n, 0) AS n, coalesce(nn, 0) AS nn, coalesce(d, 0) AS d, coalesce(o, 0) AS o "
    "FROM fetch_runs f LEFT JOIN c ON f.run_id = c.run_id) "
    "SELECT run_id, 'structure' AS check_name, true AS ok, n FROM w UNION ALL "
    "SELECT run_id, 'nulls', nn = 0, nn FROM w UNION ALL SELECT run_id, 'duplicates', d = 0, d FROM w UNION ALL "
    "SELECT run_id, 'ranges', o = 0, o FROM w"
)

SELECT_SERIES_SQL = (
    "WITH named AS (SELECT DISTINCT run_id, unnest(series_filter) AS series_id FROM fetch_runs WHERE series_filter IS NOT NULL) "
    "SELECT n.run_id, c.series_id, c.source_code FROM named n JOIN indicator_series c ON n.series_id = c.series_id "
    "UNION ALL SELECT f.run_id, c.series_id, c.source_code FROM fetch_runs f, indicator_series c WHERE f.series_filter IS NULL"
)

_OK_START = "(forced_start IS NULL OR regexp_full_match(forced_start, '[0-9]{4}-([1-9]|1[0-2])'))"

REQUEST_RANGES_SQL = (
    f"WITH sel AS ({SELECT_SERIES_SQL}), {parsed('indicator_store')}, "
    "m AS (SELECT series_id, max(period_date) AS d FROM parsed WHERE period_date IS NOT NULL GROUP BY series_id), "
    "x AS (SELECT s.run_id, s.series_id, s.source_code, coalesce(f.forced_start, CASE WHEN f.mode = 'incremental' THEN "
    "coalesce(CAST(year(m.d + INTERVAL 1 MONTH) AS VARCHAR) || '-' || CAST(month(m.d + INTERVAL 1 MONTH) AS VARCHAR), '2020-1') END, "
    "'2020-1') AS start_period, coalesce(f.end_period, '2025-12') AS end_period, p.base_url, p.response_format "
    "FROM sel s JOIN fetch_runs f ON s.run_id = f.run_id "
    f"LEFT JOIN m ON s.series_id = m.series_id LEFT JOIN indicator_series c ON s.series_id = c.series_id "
    f"LEFT JOIN providers p ON c.provider_code = p.provider_code WHERE {_OK_START.replace('forced_start', 'f.forced_start')}) "
    "SELECT run_id, series_id, source_code, start_period, end_period, "
    "concat_ws('/', base_url, source_code, response_format, start_period, end_period) AS url FROM x "
    f"WHERE {api_date('start_period')} <= {api_date('end_period')}"
)

SCORECARD_SQL = (
    f"WITH sel AS ({SELECT_SERIES_SQL}), {_DEDUPED}, "
    f"st AS (SELECT dd.run_id, dd.series_id, count(*) AS n_rows, count(*) FILTER (WHERE {_OUT}) AS outliers, "
    "min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value FROM dd "
    "LEFT JOIN range_rules r ON dd.series_id = r.series_id GROUP BY dd.run_id, dd.series_id) "
    "SELECT s.run_id, s.series_id, coalesce(st.n_rows, 0) AS n_rows, coalesce(st.outliers, 0) AS outliers, "
    "st.min_value, st.max_value, st.mean_value FROM sel s LEFT JOIN st ON s.run_id = st.run_id AND s.series_id = st.series_id "
    "WHERE s.run_id IN (SELECT run_id FROM batch)"
)

VALIDATE_BATCH_SQL = (
    f"WITH {_DEDUPED}, "
    "bad AS (SELECT run_id FROM batch GROUP BY run_id HAVING count(*) FILTER (WHERE series_id IS NULL) / count(*) > 0.10 "
    "OR count(*) FILTER (WHERE period_label IS NULL) / count(*) > 0.10 OR count(*) FILTER (WHERE value IS NULL) / count(*) > 0.10) "
    "SELECT run_id, fetch_id, period_index, series_id, period_label, value, series_name FROM dd "
    "WHERE run_id NOT IN (SELECT run_id FROM bad)"
)

RUN_STATUS_SQL = (
    f"WITH {RESPONSES}, fe AS (SELECT run_id, count(DISTINCT fetch_id) AS n FROM api_payloads GROUP BY run_id), "
    "fa AS (SELECT run_id, count(*) AS n FROM classified WHERE error IS NOT NULL GROUP BY run_id), "
    "x AS (SELECT f.run_id, f.forced_start, coalesce(fe.n, 0) AS fetches, coalesce(fa.n, 0) AS failed_fetches "
    "FROM fetch_runs f LEFT JOIN fe ON f.run_id = fe.run_id LEFT JOIN fa ON f.run_id = fa.run_id) "
    f"SELECT run_id, fetches, failed_fetches, CASE WHEN NOT {_OK_START} THEN 'FAILED' "
    "WHEN fetches > 0 AND failed_fetches = fetches THEN 'FAILED' WHEN failed_fetches > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status FROM x"
)

_LOADED = (
    f"{OBSERVATIONS}, ob AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, series_id, period_label "
    "ORDER BY landed_at, fetch_id, period_index) AS _n FROM obs) WHERE _n = 1), "
    f"tot AS (SELECT ob.run_id, count(*) AS n_rows, count(DISTINCT ob.series_id) AS series, "
    f"count(*) FILTER (WHERE {_OUT}) AS outliers FROM ob LEFT JOIN range_rules r ON ob.series_id = r.series_id GROUP BY ob.run_id)"
)

RUN_SUMMARY_SQL = (
    f"WITH {_LOADED}, st AS ({RUN_STATUS_SQL.replace('WITH ' + RESPONSES + ', ', 'WITH ')}) "
    "SELECT f.run_id, coalesce(t.n_rows, 0) AS n_rows, coalesce(t.series, 0) AS series, coalesce(t.outliers, 0) AS outliers, "
    "st.failed_fetches AS errors, st.status FROM fetch_runs f LEFT JOIN tot t ON f.run_id = t.run_id JOIN st ON f.run_id = st.run_id"
)

MISSING_SERIES_SQL = (
    f"WITH sel AS ({SELECT_SERIES_SQL}), {OBSERVATIONS} "
    "SELECT s.run_id, s.series_id FROM sel s ANTI JOIN (SELECT DISTINCT run_id, series_id FROM obs) o "
    "ON s.run_id = o.run_id AND s.series_id = o.series_id"
)

RUN_AUDIT_SQL = (
    f"WITH {_LOADED}, batch AS (SELECT * FROM cleaned WHERE value IS NOT NULL), "
    "du AS (SELECT run_id, count(*) - count(DISTINCT {'s': series_id, 'p': period_label}) AS d FROM batch GROUP BY run_id), "
    f"st AS ({RUN_STATUS_SQL.replace('WITH ' + RESPONSES + ', ', 'WITH ')}) "
    "SELECT f.run_id, f.mode, f.started_at, st.status, st.fetches, st.failed_fetches, coalesce(t.n_rows, 0) AS n_rows, "
    "coalesce(t.series, 0) AS series, coalesce(du.d, 0) AS duplicates, coalesce(t.outliers, 0) AS outliers "
    "FROM fetch_runs f JOIN st ON f.run_id = st.run_id LEFT JOIN tot t ON f.run_id = t.run_id LEFT JOIN du ON f.run_id = du.run_id"
)

FETCH_RETRY_PLAN_SQL = f"""
WITH {RESPONSES},
requests AS (
    SELECT run_id, series_id, request_start, request_end, count(*) AS failures,
           last(error ORDER BY landed_at, fetch_id) AS last_error,
           last(http_status ORDER BY landed_at, fetch_id) AS last_status
    FROM classified GROUP BY ALL HAVING count(*) = count(error)
)
SELECT run_id, series_id, request_start AS start_period, request_end AS end_period,
       base_url || '/' || source_code || '/' || response_format || '/' || request_start || '/' || request_end AS url,
       failures, last_error, last_status
FROM requests JOIN indicator_series USING (series_id) JOIN providers USING (provider_code)
WHERE {api_date('request_start')} <= {api_date('request_end')}
"""
