"""Continuous report of revised observations, with the previous and the new value.

Every response that brought a key is kept with the value it brought and the
value of the response before it.  A response that arrives late takes its place
by landing time: it gets its own row, and the response after it a corrected
one.  Of several rows for one response the newest micro-batch counts.  Each
micro-batch writes under its own number, so one that is repeated after a stop
replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthfold import schema
from monthfold.sources import payloads
from monthfold.sources.tables import read_parquet, stream_source

KEY = ("series_id", "period_label")

ARRIVALS = schema.struct(
    ("series_id", schema.S), ("period_label", schema.S), ("fetch_id", schema.L), ("landed_at", schema.TS),
    ("previous_value", schema.D), ("new_value", schema.D), ("batch", schema.L),
)


def _newest(arrivals: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("previous_value", "new_value"), "batch").alias("_last")
    return arrivals.groupBy(*KEY, "fetch_id", "landed_at").agg(last).select(*KEY, "fetch_id", "landed_at", "_last.*")


def placed(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Arrivals that a set of landed responses adds to the ``known`` ones, or corrects among them.

    The value a response brought for a key is that of its smallest period
    index.  New and known arrivals are shuffled once, by key, which serves the
    grouping and both windows.  Keys without a new arrival give no rows.
    """
    response = [*KEY, "fetch_id", "landed_at"]
    came = payloads.observations(landed, copies=True).select(*response, F.struct("period_index", "value").alias("_came"))
    known = known.select(*response, F.struct("batch", "previous_value", "new_value").alias("_known"))
    rows = came.unionByName(known, allowMissingColumns=True).repartition(*KEY)
    rows = rows.groupBy(*response).agg(F.min("_came").alias("_came"), F.max("_known").alias("_known"))
    new = F.col("_known").isNull()
    seen = F.max(~new).over(Window.partitionBy(*KEY, "fetch_id"))
    rows = rows.withColumn("_seen", seen).filter(~new | ~F.col("_seen")).select(
        *response, new.alias("_new"), "_known.previous_value",
        F.when(new, F.col("_came.value")).otherwise(F.col("_known.new_value")).alias("new_value"),
    )
    before = F.lag("new_value").over(Window.partitionBy(*KEY).orderBy("landed_at", "fetch_id"))
    rows = rows.withColumn("_before", before).filter(F.col("_new") | ~F.col("_before").eqNullSafe(F.col("previous_value")))
    return rows.select(*response, F.col("_before").alias("previous_value"), "new_value")


def apply_landed(spark: SparkSession, sink: str, landed: DataFrame, number: int) -> None:
    """Place a micro-batch's responses among the earlier ones of their keys."""
    known = read_parquet(spark, sink, ARRIVALS).filter(F.col("batch") != number)
    placed(landed, known).write.mode("overwrite").parquet(f"{sink}/batch={number}")


def start(spark: SparkSession, source_path: str, sink: str, checkpoint: str, trigger=None):
    """Follow a landing folder and keep ``sink`` up to date until stopped."""

    def place(batch: DataFrame, number: int) -> None:
        apply_landed(batch.sparkSession, sink, batch, number)

    stream = stream_source(spark, source_path, schema.API_PAYLOADS)
    writer = stream.writeStream.foreachBatch(place).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_revisions(spark: SparkSession, sink: str) -> DataFrame:
    """One row per response whose value differs from the one before it."""
    revised = F.col("previous_value").isNotNull() & (F.col("previous_value") != F.col("new_value"))
    rows = _newest(read_parquet(spark, sink, ARRIVALS)).filter(revised)
    return rows.select(*KEY, "fetch_id", "landed_at", "previous_value", "new_value")
