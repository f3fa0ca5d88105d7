"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.session import new_workspace


def _minimum(rows: DataFrame, node: str, other: str) -> DataFrame:
    return rows.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: ``node`` and ``component``, the smallest node it reaches.

    ``links`` has two columns of node numbers; direction, repeats and links to
    oneself don't matter.  Nodes without links are absent from the result.
    Every round hooks each node's larger neighbours, then the smaller ones, to
    its smallest neighbour; the rounds grow with the logarithm of the longest
    chain.  Each one is written to the shared folder, so plans stay short.
    """
    spark = links.sparkSession
    folder = new_workspace(spark, "components")
    first, second = (F.col(c) for c in links.columns[:2])
    rows = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    rows = rows.where("a > b").distinct()
    known = None
    for step in range(100):
        rows.write.parquet(f"{folder}/{step}")
        rows = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        state = rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                rows.select(F.col("b"), F.col("b")).distinct()
            )
        known = state
        both = rows.union(rows.select("b", "a"))
        lows = _minimum(both, "a", "b").select("node", F.least("node", "low").alias("low"))
        larger = rows.join(lows, rows["b"] == lows["node"]).select("a", F.col("low").alias("b")).distinct()
        lows = _minimum(larger, "a", "b")
        smaller = larger.join(lows, larger["a"] == lows["node"]).where("b > low").select("b", "low")
        rows = smaller.union(lows).toDF("a", "b").distinct()
    raise RuntimeError("the components did not settle")
