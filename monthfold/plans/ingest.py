"""Jobs over landed API responses: parsing, cleaning, quarantine and ingest."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold import schema
from monthfold.operators import merge, quality, windows
from monthfold.plans.sql_parts import CLEANED, OBSERVATIONS, RESPONSES, date_api, label_error
from monthfold.session import new_workspace
from monthfold.sources import payloads
from monthfold.sources.tables import read_parquet, read_table

# Load time stamped by jobs run without an explicit one.
DEFAULT_LOAD_TIME = _dt.datetime(2027, 1, 1)


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_payloads")


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.flatten(_payloads(spark, data_dir)).select(
        "fetch_id", "period_index", "series_id", "period_label", "value_text", "series_name"
    )


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.fetch_errors(_payloads(spark, data_dir)).drop("landed_at")


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = payloads.with_value(payloads.flatten(_payloads(spark, data_dir)))
    return flat.select("fetch_id", "period_index", "value_text", "value")


def received_batch(payloads_df: DataFrame, copies: bool = False) -> DataFrame:
    """Received rows that carry a number, labels unchecked: the gated batch of each run.

    With ``copies``, repeated landings stay; first arrivals don't change with them.
    """
    return with_numbers(payloads.flatten(payloads_df, copies))


BATCH_COLUMNS = ("run_id", "fetch_id", "period_index", "series_id", "period_label", "value", "series_name", "landed_at")


def with_numbers(flat: DataFrame) -> DataFrame:
    """Raw period rows that carry a number, with ``alone`` if they have it."""
    kept = [*BATCH_COLUMNS, *(c for c in ("alone",) if c in flat.columns)]
    return payloads.with_value(flat).filter(F.col("value").isNotNull()).select(*kept)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return received_batch(_payloads(spark, data_dir)).select(
        "fetch_id", "period_index", "series_id", "period_label", "value", "series_name"
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.rejected_rows(payloads.flatten(_payloads(spark, data_dir)))


def extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and series with a usable response: responses, periods received, valid values."""
    counts = payloads.response_counts(_payloads(spark, data_dir))
    return counts.groupBy("run_id", "series_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("n_periods").alias("periods_received"),
        F.sum("n_values").alias("valid_values"),
    )


def ingest(payloads_df: DataFrame, out_dir: str) -> dict[str, str]:
    """Land responses as three tables under ``out_dir`` and return their paths.

    ``observations`` (partitioned by year) holds one clean row per received
    period; ``rejected_rows`` the rows that cannot be loaded with their
    reason; ``fetch_errors`` the unusable responses with their error kind.
    Bodies are parsed once, into a flat work table of period and error rows
    that the three tables are cut from.  Each table is written with
    ``overwrite``, so a rerun after a stop leaves the same tables.
    """
    spark = payloads_df.sparkSession
    work = f"{out_dir}/_work/landed"
    payloads.landed_rows(payloads_df).write.mode("overwrite").parquet(work)
    landed = spark.read.parquet(work)
    flat = landed.filter(F.col("error").isNull()).drop("error")
    paths = {
        "observations": f"{out_dir}/observations",
        "rejected_rows": f"{out_dir}/rejected_rows",
        "fetch_errors": f"{out_dir}/fetch_errors",
    }
    payloads.observations_from_flat(flat).write.mode("overwrite").partitionBy("year").parquet(paths["observations"])
    payloads.rejected_rows(flat).write.mode("overwrite").parquet(paths["rejected_rows"])
    landed.filter(F.col("error").isNotNull()).select(
        "fetch_id", "run_id", "series_id", "http_status", "error", "landed_at"
    ).write.mode("overwrite").parquet(paths["fetch_errors"])
    return paths


def read_fetch_errors(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schema.struct(
        ("fetch_id", schema.L), ("run_id", schema.L), ("series_id", schema.S), ("http_status", schema.I),
        ("error", schema.S), ("landed_at", schema.TS),
    ))


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schema.OBSERVATIONS).select(
        *[f.name for f in schema.OBSERVATIONS.fields]
    )


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed response and read back the observation table."""
    paths = ingest(_payloads(spark, data_dir), new_workspace(spark, "ingest"))
    return read_observations(spark, paths["observations"])


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations of every landed response, computed without writing.

    Repeated landings are kept: every caller reduces by key with a first or
    last arrival or a distinct count, which copies do not change.
    """
    return payloads.observations(_payloads(spark, data_dir), copies=True)


DEDUPE_CARRY = ("period_date", "value", "series_name")


def first_observations(obs: DataFrame) -> DataFrame:
    """One observation per (series, period): the first to arrive."""
    return quality.first_arrival(obs, ["series_id", "period_label"], DEDUPE_CARRY)


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    out = first_observations(observations(spark, data_dir))
    return out.select(
        "series_id", "period_label", "period_date", "value", "series_name", "fetch_id",
        "period_index", "landed_at",
    )


def run_batches(obs: DataFrame) -> DataFrame:
    """Each run's observations, first arrival per key, enriched within the run only."""
    first = quality.first_arrival(obs, ["run_id", "series_id", "period_label"], DEDUPE_CARRY)
    enriched = windows.with_derived(first, key=["run_id", "series_id"])
    return enriched.select(
        "run_id", "series_id", "period_label", "period_date", "value", "series_name",
        "pct_change", "moving_avg_3",
    )


def transform_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_batches(observations(spark, data_dir))


def obs_id(series_id, period_label):
    """A stable text id for an observation key, equal exactly for equal keys.

    The series id is length-prefixed, so different keys never share an id.
    """
    return F.concat(
        F.length(series_id).cast("string"), F.lit(":"), series_id, F.lit("|"), period_label
    )


def stamp_rows(spark: SparkSession, data_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    keys = observations(spark, data_dir).select("series_id", "period_label").distinct()
    return keys.select(
        "series_id", "period_label",
        obs_id(F.col("series_id"), F.col("period_label")).alias("obs_id"),
        F.lit(load_time).cast("timestamp_ntz").alias("loaded_at"),
    )


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys received with two or more distinct values, with first and last arrivals."""
    obs = observations(spark, data_dir)
    order = [F.col(c) for c in quality.ARRIVAL_ORDER]
    out = obs.groupBy("series_id", "period_label").agg(
        F.count_distinct("fetch_id").alias("responses"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.struct(*order, F.col("value")))["value"].alias("first_value"),
        F.max(F.struct(*order, F.col("value")))["value"].alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return out.filter(F.col("distinct_values") >= 2)


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received series: which months the store misses or holds with an older value."""
    newest = quality.last_arrival(observations(spark, data_dir), merge.KEY, ["period_date", "value"])
    return merge.reconcile(newest, read_table(spark, data_dir, "indicator_store"))


#: Size of the sketches that count series, as a power of two: errors of about 0.8 %.
SKETCH_SIZE = 14


def approx_series_counts(spark: SparkSession, data_dir: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Per provider and landing day: exact responses and approximate distinct series.

    Each response is counted once before the sketches are made: distinct counts
    beside a sketch would keep one sketch for every response.
    """

    def good(responses: DataFrame) -> DataFrame:
        return payloads.usable(responses, copies=True).select("fetch_id", "series_id", "landed_at")

    once = payloads.without_copies(_payloads(spark, data_dir), good, ["fetch_id"])
    cat = read_table(spark, data_dir, "indicator_series").select("series_id", "provider_code")
    rows = once.join(cat, "series_id", "inner").withColumn("landing_day", F.to_date("landed_at"))
    return rows.groupBy("provider_code", "landing_day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.hll_sketch_estimate(F.hll_sketch_agg("series_id", size)).alias("approx_series"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables, stating what the jobs above return.

FLATTEN_PAYLOADS_SQL = (
    f"WITH {RESPONSES} SELECT fetch_id, period_index, series_id, period_label, value_text, series_name FROM flat"
)

FETCH_ERRORS_SQL = (
    f"WITH {RESPONSES} SELECT fetch_id, run_id, series_id, http_status, error FROM classified WHERE error IS NOT NULL"
)

CLEAN_VALUES_SQL = f"WITH {RESPONSES}, {CLEANED} SELECT fetch_id, period_index, value_text, value FROM cleaned"

DROP_MISSING_SQL = (
    f"WITH {RESPONSES}, {CLEANED} SELECT fetch_id, period_index, series_id, period_label, value, series_name "
    "FROM cleaned WHERE value IS NOT NULL"
)

QUARANTINE_ROWS_SQL = (
    f"WITH {RESPONSES}, {CLEANED}, r AS (SELECT *, coalesce({label_error('period_label')}, "
    "CASE WHEN value_text IS NULL OR regexp_replace(value_text, '^\\s+|\\s+$', '', 'g') IN ('', 'n.d.') THEN 'no_value' END, "
    "CASE WHEN value IS NULL THEN 'bad_number' END) AS reason FROM cleaned) "
    "SELECT fetch_id, period_index, series_id, period_label, value_text, reason FROM r WHERE reason IS NOT NULL"
)

EXTRACT_COUNTS_SQL = (
    f"WITH {RESPONSES}, {CLEANED}, "
    "r AS (SELECT run_id, series_id, count(*) AS responses, sum(json_array_length(body, '$.periods')) AS periods_received "
    "FROM usable GROUP BY run_id, series_id), "
    "v AS (SELECT run_id, series_id, count(value) AS valid_values FROM cleaned GROUP BY run_id, series_id) "
    "SELECT r.run_id, r.series_id, r.responses, CAST(r.periods_received AS BIGINT) AS periods_received, "
    "coalesce(v.valid_values, 0) AS valid_values FROM r LEFT JOIN v ON r.run_id = v.run_id AND r.series_id = v.series_id"
)

INGEST_PAYLOADS_SQL = (
    f"WITH {OBSERVATIONS} SELECT run_id, fetch_id, period_index, series_id, period_label, period_date, year, value, "
    "series_name, landed_at FROM obs"
)

DEDUPE_FIRST_SQL = (
    f"WITH {OBSERVATIONS}, f AS (SELECT *, row_number() OVER (PARTITION BY series_id, period_label "
    "ORDER BY landed_at, fetch_id, period_index) AS _n FROM obs) "
    "SELECT series_id, period_label, period_date, value, series_name, fetch_id, period_index, landed_at FROM f WHERE _n = 1"
)

TRANSFORM_BATCHES_SQL = (
    f"WITH {OBSERVATIONS}, f AS (SELECT *, row_number() OVER (PARTITION BY run_id, series_id, period_label "
    "ORDER BY landed_at, fetch_id, period_index) AS _n FROM obs), "
    "b AS (SELECT *, lag(value) OVER w AS p, avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3 "
    "FROM f WHERE _n = 1 WINDOW w AS (PARTITION BY run_id, series_id ORDER BY period_date)) "
    "SELECT run_id, series_id, period_label, period_date, value, series_name, "
    "CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE (value / p - 1) * 100 END AS pct_change, moving_avg_3 FROM b"
)

STAMP_ROWS_SQL = (
    f"WITH {OBSERVATIONS}, k AS (SELECT DISTINCT series_id, period_label FROM obs) "
    "SELECT series_id, period_label, CAST(length(series_id) AS VARCHAR) || ':' || series_id || '|' || period_label AS obs_id, "
    f"TIMESTAMP '{DEFAULT_LOAD_TIME.isoformat(sep=' ')}' AS loaded_at FROM k"
)

VALUE_REVISIONS_SQL = (
    f"WITH {OBSERVATIONS}, g AS (SELECT series_id, period_label, count(DISTINCT fetch_id) AS responses, "
    "count(DISTINCT value) AS distinct_values, "
    "first(value ORDER BY landed_at, fetch_id, period_index) AS first_value, "
    "first(value ORDER BY landed_at DESC, fetch_id DESC, period_index DESC) AS last_value, "
    "min(value) AS min_value, max(value) AS max_value FROM obs GROUP BY series_id, period_label) "
    "SELECT * FROM g WHERE distinct_values >= 2"
)

RECONCILE_STORE_SQL = f"""
WITH {OBSERVATIONS},
newest AS (
    SELECT * FROM obs
    QUALIFY row_number() OVER (PARTITION BY series_id, period_label ORDER BY landed_at DESC, fetch_id DESC, period_index DESC) = 1
),
j AS (
    SELECT n.series_id, n.period_date, s.id IS NULL AS missing, n.value IS NOT DISTINCT FROM s.value AS matching
    FROM newest n LEFT JOIN indicator_store s ON s.series_id = n.series_id AND s.period_label = n.period_label
),
d AS (SELECT *, CASE WHEN missing OR NOT matching THEN period_date END AS reload FROM j)
SELECT series_id, count(*) AS received, count_if(NOT missing AND matching) AS matching,
       count_if(NOT missing AND NOT matching) AS stale, count_if(missing) AS missing,
       {date_api('min(reload)')} AS reload_start, {date_api('max(reload)')} AS reload_end
FROM d GROUP BY series_id
"""
