"""Mixing a corpus to target weights over a tree of sources.

A token budget flows down the tree.  Siblings share their parent's budget by
weight; what one can't supply goes to its siblings by weight, and only what
the whole family can't supply goes to the family's own siblings.  A leaf
repeats its documents in full epochs and ends with the beginning of one more,
in an order that a seed gives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.session import new_workspace

#: Joins the names on the way to a node in the keys of a weight table.
STEP = "/"


def text_domain(text: str = "text") -> Column:
    """``table`` for texts that set cells apart with bars, else ``prose``."""
    return F.when(F.contains(F.col(text), F.lit(" | ")), "table").otherwise("prose")


def estimated_tokens(text: str = "text") -> Column:
    """One token per four UTF-8 bytes, and one more: close enough to weigh sources by."""
    return 1 + F.floor(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float) -> DataFrame:
    """``leaves`` (levels and ``capacity``) with each one's share of ``budget``.

    ``weights`` maps a node's path, such as ``"prose/en"``, to its weight among
    its siblings; nodes not named weigh 1, and nodes with weight 0 get nothing.
    """
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None

    def weight(names: Sequence[str]) -> Column:
        return F.coalesce(F.try_element_at(table, F.concat_ws(STEP, *names)), F.lit(1.0)) if weights else F.lit(1.0)

    # What gets nothing doesn't count as a supply of the nodes above it.
    for depth in range(1, len(levels) + 1):
        leaves = leaves.where(weight(levels[:depth]) > 0)
    shares = leaves.sparkSession.range(1).select(F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        parent, names = list(levels[: depth - 1]), list(levels[:depth])
        nodes = leaves.groupBy(*names).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight(names))
        nodes = nodes.join(shares, parent) if parent else nodes.crossJoin(shares)
        # The level to which siblings are filled: the highest found when those
        # that run dry first are taken as used up.
        family = Window.partitionBy(*parent)
        order = family.orderBy(F.col("capacity") / F.col("weight"), levels[depth - 1])
        used = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("budget") - used) / left)
        level = F.max("level").over(family)
        shares = nodes.select(*names, F.least("capacity", F.col("weight") * level).alias("budget"))
    return shares


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    tokens: Column,
    budget: float | None = None,
    most_epochs: int = 4,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """The rows of the mixture: ``docs`` with an ``epoch`` column, repeated per epoch.

    ``levels`` names the tree's levels from the top, with the columns that tell
    a row's place; NULL counts as an empty name.  ``tokens`` is a row's size,
    ``budget`` the tokens wanted, by default as many as there are.  A leaf's
    last epoch ends with the document that reaches its budget.  Rows that
    repeat a key are chosen together.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "mixing")
    names = list(levels)
    place = [F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in levels.items()]
    docs = docs.drop("epoch")

    docs.select(*place, F.col(key).alias("key"), tokens.cast("long").alias("tokens")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    leaves = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(most_epochs)))
    wanted = budget if budget is not None else leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = share_budget(leaves, names, weights, wanted).join(leaves, names)
    plan = plan.withColumn("full", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    plan = plan.withColumn("rest", F.greatest(F.col("budget") - F.col("full") * F.col("tokens"), F.lit(0.0)))
    plan.select(*names, "full", "rest").write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")

    # Where each leaf's last epoch ends: first the range of hashes, by totals
    # that combine before the shuffle, then the row within that range.
    def turn(full: str, row_key: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col(full), row_key)

    last = sizes.join(plan.where("rest > 0"), names).withColumn("turn", turn("full", F.col("key")))
    last = last.withColumn("range", F.shiftright("turn", 52))
    totals = last.groupBy(*names, "range").agg(F.sum("tokens").alias("tokens"))
    running = Window.partitionBy(*names).orderBy("range")
    totals = totals.withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
    end = totals.join(plan, names).where("before < rest and before + tokens >= rest")
    end = last.join(end.select(*names, "range", "before"), [*names, "range"])
    running = Window.partitionBy(*names).orderBy("turn", "key")
    end = end.withColumn("before", F.col("before") + F.sum("tokens").over(running) - F.col("tokens"))
    end = end.where("before < rest").groupBy(*names).agg(F.max(F.struct("turn", "key")).alias("end"))
    plan.join(end, names, "left").write.parquet(f"{folder}/ends")
    plan = spark.read.parquet(f"{folder}/ends")

    rows = docs.select(F.struct("*").alias("row"), *place).join(plan, names)
    row_key = F.col("row")[key]
    chosen = F.struct(turn("full", row_key).alias("turn"), row_key.alias("key")) <= F.col("end")
    times = F.col("full") + F.coalesce(chosen, F.lit(False)).cast("int")
    return rows.where(times > 0).select(
        "row.*", F.explode(F.sequence(F.lit(0), (times - 1).cast("int"))).alias("epoch")
    )
