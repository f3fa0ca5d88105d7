"""Published annual statistics, kept up to date from what each load changed.

The statistics of a store are a table of their own, in the same partitions as
the store.  After a load only the series and years in which it inserted a key or
changed a value are computed again, from the rows that the load left with its
change, so the store itself isn't read.  All other rows stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold import schema
from monthfold.functions import periods
from monthfold.operators import merge as merge_ops, views
from monthfold.plans import load
from monthfold.plans.ingest import DEFAULT_LOAD_TIME
from monthfold.session import new_workspace
from monthfold.sources import store as store_io
from monthfold.sources.tables import read_parquet, read_table

REPORTS = "_reports"
YEAR = ["series_id", "year"]
STATISTICS = schema.struct(
    ("series_id", schema.S), ("year", schema.I), ("months", schema.L),
    *[(c, schema.D) for c in ("mean_value", "min_value", "max_value", "stddev_value", "open_value", "close_value")],
)
STORED = store_io.with_partitions(STATISTICS)
COLUMNS = [f.name for f in STATISTICS.fields]
REPORT = schema.struct(
    *[(f.name, f.dataType) for f in STATISTICS.fields],
    ("inserted", schema.L), ("revised", schema.L), ("previous_mean", schema.D), ("previous_close", schema.D),
)


def publish(spark: SparkSession, store_path: str, path: str) -> None:
    """Write the annual statistics of a whole store to ``path``."""
    store_io.write_partitioned(views.annual_stats(store_io.read_store(spark, store_path)), path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The statistics at ``path``, one row per series and year."""
    return read_parquet(spark, path, STORED).select(*COLUMNS)


def changed_years(merged: DataFrame) -> DataFrame:
    """Series and years in which a load inserted a key or changed a value, with the number of each.

    A NULL differs from every number; a new load time alone is no change.
    """
    new = F.col("action") == merge_ops.INSERT
    revised = (F.col("action") == merge_ops.UPDATE) & ~F.col("value").eqNullSafe(F.col("old_value"))
    return (
        views.valid_rows(merged)
        .where(new | revised)
        .groupBy(*YEAR)
        .agg(
            F.count_if(new).alias("inserted"),
            F.count_distinct(F.when(revised, F.col("period_label"))).alias("revised"),
        )
    )


def refresh(spark: SparkSession, store_path: str, path: str, change: str) -> DataFrame:
    """Bring the statistics at ``path`` up to date with one change of the store; report what changed.

    The report has the new statistics of each changed series and year, the
    mean and last value before, and the numbers of inserted and revised keys.
    It is written before the statistics change, so a call after a stop, or a
    second one, gives the same report and leaves the same table.
    """
    report_path = f"{path}/{REPORTS}/{change}"
    state = store_io.change_state(spark, path, change)
    if state is None:
        merged = load.read_merged(spark, store_path, change)
        changed = changed_years(merged)
        buckets = store_io.bucket_count(spark, path)
        published = read_parquet(spark, path, STORED)
        before = published.select(*YEAR, F.col("mean_value").alias("previous_mean"), F.col("close_value").alias("previous_close"))
        report = views.annual_stats(merged).join(changed, YEAR).join(before, YEAR, "left")
        report.select(*[f.name for f in REPORT.fields]).write.mode("overwrite").parquet(report_path)
        rows = read_parquet(spark, report_path, REPORT).withColumn("bucket", store_io.series_bucket(buckets))
        touched = store_io.in_partitions(rows)
        others = published.where(touched).join(rows.select(*YEAR), YEAR, "left_anti")
        parts = rows.select(*others.columns).unionByName(others)
        store_io.replace_partitions(spark, path, change, parts, STORED, state=None)
    elif state == "staged":
        store_io.replace_partitions(spark, path, change, None, STORED, state=state)
    return read_parquet(spark, report_path, REPORT)


def refresh_annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the default range into a copy of the store; report the series and years whose statistics changed."""
    work = new_workspace(spark, "annual-statistics")
    store_path, path = f"{work}/store", f"{work}/statistics"
    load.seed_store(spark, data_dir, store_path)
    publish(spark, store_path, path)
    load.backfill(
        spark, store_path, read_table(spark, data_dir, "api_payloads"), periods.DEFAULT_START,
        periods.DEFAULT_END, DEFAULT_LOAD_TIME, "backfill",
    )
    return refresh(spark, store_path, path, "backfill").select(
        *YEAR, "inserted", "revised", "months", "previous_mean", "mean_value", "previous_close", "close_value"
    )
