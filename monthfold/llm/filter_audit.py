"""What every filter of a set removes, for every order in which they may be applied.

A document is known by its mask: the filters that it fails.  In lexicographic
order, all permutations of the filters that begin alike are neighbours, so the
orders in which a mask is removed at one step by one filter are a few intervals
of ranks.  Each mask adds its documents where such an interval begins and takes
them off where it ends; running sums over the ranks then give every order's
figures at once, and documents are counted only once, by mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.session import new_workspace

#: Filters at most: their orders are all listed.
MOST_FILTERS = 7


def removal_intervals(mask: int, filters: int) -> Iterator[tuple[int, int, int, int]]:
    """Where documents failing the filters in ``mask`` are removed, over all orders.

    Yields step (from 1), filter, and the first and the next rank of an interval.
    """

    def extend(passed: tuple[int, ...], rank: int) -> Iterator[tuple[int, int, int, int]]:
        left = [f for f in range(filters) if f not in passed]
        size = factorial(len(left) - 1) if left else 0
        for digit, f in enumerate(left):
            first = rank + digit * size
            if mask >> f & 1:
                yield len(passed) + 1, f, first, first + size
            else:
                yield from extend((*passed, f), first)

    return extend((), 0)


def copies_of_smaller(docs: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """Every row with ``out``: whether a row with a smaller key has the same text.

    Texts are compared by SHA-256, and only keys and digests are shuffled.  The
    smallest key of each text is joined back on key and text, so copies of one
    text don't meet in one task.  NULL keys come after all others.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    rows = docs.withColumn("_digest", digest)
    firsts = docs.select(F.col(key).alias("_key"), digest.alias("_same")).groupBy("_same").agg(F.min("_key").alias("_first"))
    joined = rows.join(firsts, (F.col(key).eqNullSafe(F.col("_first"))) & (F.col("_digest") == F.col("_same")), "left")
    return joined.withColumn(out, F.col("_same").isNull()).drop("_digest", "_same", "_first")


def audit_filters(docs: DataFrame, fails: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """Per part, order of the filters and step: what the filter of this step removes.

    ``fails`` has a condition for each filter, by a letter; NULL counts as
    passing.  ``lost`` names further counts, of the removed documents that meet
    a condition.  Returns part (NULL as an empty string), filter_order and step,
    and numbers of documents: kept after the step, removed by it, redundant
    (failing the filter, but removed before), unique_fails (failing this filter
    only), those of ``lost``, and shapley: what this filter removes, summed over
    all orders.  Without documents there are no rows.
    """
    spark = docs.sparkSession
    letters = sorted(fails)
    if not 0 < len(letters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    bits = [F.when(fails[f], F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(letters)]
    mask = sum(bits[1:], bits[0])
    masks = docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), *(c.alias(n) for n, c in lost.items()))
    masks = masks.groupBy("part", "mask").agg(F.count("*").alias("docs"), *(F.count_if(n).alias(n) for n in lost))
    # A few rows a part, read twice below.
    folder = new_workspace(spark, "masks")
    masks.write.parquet(folder)
    masks = spark.read.schema(masks.schema).parquet(folder)

    # Tables of the filters alone: a row for every interval, and for every order and step.
    intervals = spark.createDataFrame(
        [(m, *found) for m in range(1, 1 << len(letters)) for found in removal_intervals(m, len(letters))],
        "mask int, step int, filter int, first int, next int",
    )
    orders = spark.createDataFrame(
        [
            (rank, "".join(order), step, letter, letters.index(letter))
            for rank, order in enumerate(permutations(letters))
            for step, letter in enumerate(order, 1)
        ],
        "rank int, filter_order string, step int, letter string, filter int",
    )
    counts = ("docs", *lost)
    ends = F.inline(F.array(
        F.struct(F.col("first").alias("rank"), *(F.col(c).alias(f"d_{c}") for c in counts)),
        F.struct(F.col("next").alias("rank"), *((-F.col(c)).alias(f"d_{c}") for c in counts)),
    ))
    changes = masks.join(F.broadcast(intervals), "mask").select("part", "step", ends)
    changes = changes.groupBy("part", "step", "rank").agg(*(F.sum(f"d_{c}").alias(f"d_{c}") for c in counts))

    # Per part: all documents, and per filter those failing it, alone or not.
    each = F.explode(F.array(*(
        F.struct(F.lit(i).alias("filter"), (F.col("mask").bitwiseAND(1 << i) != 0).alias("fails"), (F.col("mask") == 1 << i).alias("alone"))
        for i in range(len(letters))
    ))).alias("at")
    totals = masks.select("part", "docs", each).groupBy("part", "at.filter").agg(
        F.sum("docs").alias("all_docs"),
        F.sum(F.when(F.col("at.fails"), F.col("docs")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("at.alone"), F.col("docs")).otherwise(0)).alias("unique_fails"),
    )
    up_to = Window.partitionBy("part", "step").orderBy("rank")
    steps = Window.partitionBy("part", "filter_order").orderBy("step")
    rows = totals.join(F.broadcast(orders), "filter").join(changes, ["part", "step", "rank"], "left")
    rows = rows.withColumns({c: F.coalesce(F.sum(f"d_{c}").over(up_to), F.lit(0)) for c in counts})
    return rows.select(
        "part", "filter_order", "step",
        (F.col("all_docs") - F.sum("docs").over(steps)).alias("kept"),
        F.col("docs").alias("removed"),
        (F.col("fails") - F.col("docs")).alias("redundant"),
        "unique_fails", *lost,
        F.sum("docs").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )
