"""Continuous watermarks: every series' latest month, kept up to date as responses land.

The watermark table is partitioned into hash buckets of ``series_id``; each
micro-batch rewrites only the buckets of the series it moved.  A watermark
is the larger of the stored and the received month, so it never moves back,
and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold import schema
from monthfold.operators import views
from monthfold.sources import payloads, store as store_io
from monthfold.sources.tables import read_parquet, stream_source

BUCKETS = 16

MARKS = schema.struct(
    ("series_id", schema.S),
    ("last_period_label", schema.S),
    ("last_period_date", schema.DT),
    ("bucket", schema.I),
)
COLUMNS = [f.name for f in MARKS.fields]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("series_id"), F.lit(buckets)).cast("int")


def read_marks(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, MARKS).select(*COLUMNS)


def seed(store_table: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    marks = views.watermarks(store_table).withColumn("bucket", _bucket(buckets))
    marks.select(*COLUMNS).write.mode("overwrite").partitionBy("bucket").parquet(path)


def apply_landed(spark: SparkSession, path: str, landed: DataFrame, change: str, buckets: int = BUCKETS) -> None:
    state = store_io.change_state(spark, path, change)
    if state == "committed":
        return
    if state == "staged":
        store_io.replace_partitions(spark, path, change, None, MARKS, ("bucket",))
        return
    obs = payloads.observations(landed, copies=True)
    received = obs.groupBy("series_id").agg(F.max(F.struct("period_date", "period_label")).alias("r"))
    current = read_marks(spark, path)
    j = current.join(received, "series_id", "right")
    stored = F.struct(F.col("last_period_date").alias("period_date"), F.col("last_period_label").alias("period_label"))
    best = F.when(F.col("last_period_date").isNull() | (F.col("r") > stored), F.col("r")).otherwise(stored)
    moved = j.filter(F.col("last_period_date").isNull() | (F.col("r") > stored)).select(
        "series_id",
        best["period_label"].alias("last_period_label"),
        best["period_date"].alias("last_period_date"),
    ).withColumn("bucket", _bucket(buckets))
    touched = moved.select("bucket").distinct()
    kept = current.join(moved.select("series_id"), "series_id", "left_anti").join(touched, "bucket", "left_semi")
    parts = moved.select(*COLUMNS).unionByName(kept.select(*COLUMNS))
    store_io.replace_partitions(spark, path, change, parts, MARKS, ("bucket",))


def start(spark: SparkSession, source_path: str, path: str, checkpoint: str, trigger=None):
    stream = stream_source(spark, source_path, schema.API_PAYLOADS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_landed(spark, path, batch, f"batch-{batch_id:09d}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
