"""Publishing: analytical views for SQL clients, the JDBC sink and fetching."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.operators import merge, quality, views
from monthfold.plans.ingest import DEFAULT_LOAD_TIME, first_observations
from monthfold.plans.load import batch_with_derived
from monthfold.plans.sql_parts import OBSERVATIONS
from monthfold.plans.store_views import FRESHNESS_AS_OF
from monthfold.sources import http, jdbc, payloads
from monthfold.sources.tables import read_table
from monthfold.operators.runs import request_ranges

VIEW_NAMES = (
    "calendar", "long_facts", "pivot_wide", "annual_stats", "series_pair", "trend", "outliers",
    "freshness",
)


def publish_views(store: DataFrame, rules: DataFrame, as_of=FRESHNESS_AS_OF) -> list[str]:
    """Register the eight analytical views, replacing earlier definitions."""
    frames = {
        "calendar": views.calendar(store),
        "long_facts": views.long_facts(store),
        "pivot_wide": views.pivot_wide(store),
        "annual_stats": views.annual_stats(store),
        "series_pair": views.series_pair(store),
        "trend": views.trend(store),
        "outliers": views.outliers(store, rules),
        "freshness": views.freshness(store, as_of),
    }
    for name in VIEW_NAMES:
        frames[name].createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and count what a client selecting everything receives."""
    names = publish_views(read_table(spark, data_dir, "indicator_store"), read_table(spark, data_dir, "range_rules"))
    counts = [
        spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS n_rows FROM `{n}`") for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def jdbc_upsert(spark: SparkSession, data_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Upsert the first arrival of every key into a table of an embedded database.

    The database lives in the job's own JVM (in-memory Derby, shipped with
    Spark); any JDBC database works the same way through :mod:`monthfold.sources.jdbc`.
    """
    url = f"jdbc:derby:memory:monthfold_{uuid.uuid4().hex};create=true"
    props = {"driver": DERBY_DRIVER}
    store = read_table(spark, data_dir, "indicator_store")
    jdbc.create_keyed_table(spark, store, url, "INDICATOR_STORE", props)
    obs = payloads.observations(read_table(spark, data_dir, "api_payloads"), copies=True)
    batch = batch_with_derived(first_observations(obs))
    batch = batch.select(
        F.xxhash64("series_id", "period_label").alias("id"), "series_id", "period_label", "value",
        "series_name", "pct_change", "moving_avg_3",
        F.lit(load_time).cast("timestamp_ntz").alias("loaded_at"),
    )
    jdbc.upsert(spark, batch, url, "INDICATOR_STORE", props)
    out = jdbc.read_table(spark, url, "INDICATOR_STORE", props)
    return out.select(*jdbc.INSERTED)


def jdbc_revisions(spark: SparkSession, data_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Bring a relational copy of the first received values up to the newest ones, sending only what changed.

    Returns the table read back.  Revised rows, and rows whose change or mean
    follows from a revised one, have ``load_time``; all others keep the time of
    the first load, a day before.
    """
    url = f"jdbc:derby:memory:monthfold_{uuid.uuid4().hex};create=true"
    props = {"driver": DERBY_DRIVER}
    rows = payloads.observations(read_table(spark, data_dir, "api_payloads"), copies=True)
    carried = ["period_date", "value", "series_name"]

    def batch(arrivals: DataFrame, loaded_at) -> DataFrame:
        stamped = batch_with_derived(arrivals).withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))
        return stamped.withColumn("id", merge.new_id(F.col("series_id"), F.col("period_label"))).select(*jdbc.INSERTED)

    first = batch(quality.first_arrival(rows, merge.KEY, carried), load_time - timedelta(days=1))
    jdbc.create_keyed_table(spark, first, url, "OBSERVATIONS", props)
    newest = batch(quality.last_arrival(rows, merge.KEY, carried), load_time)
    jdbc.upsert(spark, newest, url, "OBSERVATIONS", props, changes_only=True)
    return jdbc.read_table(spark, url, "OBSERVATIONS", props).select(*jdbc.INSERTED[1:])


def fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests every logged run makes, from the catalog and stored watermarks."""
    return request_ranges(
        read_table(spark, data_dir, "fetch_runs"),
        read_table(spark, data_dir, "indicator_series"),
        read_table(spark, data_dir, "providers"),
        read_table(spark, data_dir, "indicator_store"),
    )


def fetch_payloads(spark: SparkSession, data_dir: str, landing: str, transport=None, parallelism: int = 8) -> DataFrame:
    """Fetch every run's requests with ``transport`` and land them at ``landing``."""
    http.land(fetch_requests(spark, data_dir), landing, transport, parallelism)
    return spark.read.schema(http.LANDED).parquet(landing)


# ------------------------------------------------------------------ reference SQL
# DuckDB statement over the input tables, stating what the job above returns.


def _received(order: str) -> str:
    """Each key's first row in ``order``, with its change and mean."""
    return (
        "SELECT *, CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE (value / p - 1) * 100 END AS pct_change FROM ("
        "SELECT *, lag(value) OVER w AS p, avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3 "
        f"FROM (SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY series_id, period_label ORDER BY {order}) = 1) "
        "WINDOW w AS (PARTITION BY series_id ORDER BY period_date))"
    )


JDBC_REVISIONS_SQL = f"""
WITH {OBSERVATIONS},
f AS ({_received('landed_at, fetch_id, period_index')}),
n AS ({_received('landed_at DESC, fetch_id DESC, period_index DESC')})
SELECT series_id, period_label, n.value, f.series_name, n.pct_change, n.moving_avg_3,
       TIMESTAMP '{DEFAULT_LOAD_TIME.isoformat(sep=' ')}' - CASE WHEN n.value IS DISTINCT FROM f.value
           OR n.pct_change IS DISTINCT FROM f.pct_change OR n.moving_avg_3 IS DISTINCT FROM f.moving_avg_3
           THEN INTERVAL 0 DAY ELSE INTERVAL 1 DAY END AS loaded_at
FROM n JOIN f USING (series_id, period_label)
"""
