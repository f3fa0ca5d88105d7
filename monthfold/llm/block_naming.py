"""Exact duplicates by naming blocks, then pairs of names.

A text is cut into blocks of fixed size.  All different blocks, in order of
hash and then bytes, are named by whole numbers: the hash, and the place among
the blocks with this hash.  Neighbouring names are paired and named the same
way until one name is left.  Two texts with as many blocks have equal names
exactly when they are equal: contents are compared, not only their hashes.

A block's name needs no look-up unless another block has the same hash, so
each round is one distinct over the contents and the texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.session import new_workspace

#: Bytes of a block.
BLOCK = 16_384


def _split(text: Column, size: int) -> Column:
    """The blocks of a text's UTF-8 bytes; an empty text has none."""
    data = F.encode(text, "UTF-8")
    starts = F.filter(F.sequence(F.lit(0), F.length(data), F.lit(size)), lambda i: i < F.length(data))
    return F.transform(starts, lambda i: F.substring(data, i + F.lit(1), F.lit(size)))


def _pair(names: Column) -> Column:
    """Names two by two; the last one of an odd number stands alone."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(names) - 1, F.lit(0)), F.lit(2))
    return F.transform(starts, lambda i: F.struct(F.get(names, i).alias("left"), F.get(names, i + 1).alias("right")))


def _ranked(contents: DataFrame) -> DataFrame:
    """Contents that share a hash with other ones, numbered by their order; mostly none."""
    different = contents.distinct()
    shared = different.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    order = Window.partitionBy("hash").orderBy("content")
    return different.join(shared, "hash").withColumn("rank", F.row_number().over(order) - 1)


def _name(rows: DataFrame, hashed: Callable[[Column], Column], folder: str) -> DataFrame:
    """Replace the array ``contents`` of every row by ``names``, equal for equal contents only."""
    kept = [c for c in rows.columns if c != "contents"]
    contents = rows.select(F.explode("contents").alias("content")).select(
        hashed(F.col("content")).alias("hash"), "content"
    )
    _ranked(contents).write.parquet(f"{folder}/shared")
    shared = rows.sparkSession.read.parquet(f"{folder}/shared")
    if shared.isEmpty():
        names = F.transform("contents", lambda c: F.struct(hashed(c).alias("hash"), F.lit(0).alias("rank")))
        return rows.select(*kept, names.alias("names"))
    placed = rows.select("row", F.posexplode("contents").alias("place", "content")).withColumn(
        "hash", hashed(F.col("content"))
    )
    named = placed.join(shared, ["hash", "content"], "left").select(
        "row", F.struct("place", F.struct("hash", F.coalesce("rank", F.lit(0)).alias("rank")).alias("name")).alias("at")
    )
    named = named.groupBy("row").agg(F.transform(F.sort_array(F.collect_list("at")), lambda x: x["name"]).alias("names"))
    # Rows without contents have no place to be joined by.
    none = F.array().cast(named.schema["names"].dataType)
    return rows.select(*kept).join(named, "row", "left").withColumn("names", F.coalesce("names", none))


def name_texts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    block: int = BLOCK,
    hashed: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Per row: key, ``blocks`` and ``name``, equal for equal texts only, and ``text_sha256``.

    NULL is an empty text.  ``hashed`` may be any function of the contents.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "names")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.sha2(F.encode(whole, "UTF-8"), 256).alias("text_sha256"),
        _split(whole, block).alias("contents"),
    ).withColumn("blocks", F.size("contents"))
    done, step = [], 0
    while True:
        _name(rows, hashed, f"{folder}/{step}").write.parquet(f"{folder}/{step}/named")
        named = spark.read.parquet(f"{folder}/{step}/named")
        done.append(named.where(F.size("names") < 2))
        longer = named.where(F.size("names") > 1)
        if longer.isEmpty():
            break
        rows, step = longer.withColumn("contents", _pair(F.col("names"))).drop("names"), step + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(F.col("id").alias(key), "blocks", F.get("names", F.lit(0)).alias("name"), "text_sha256")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """Per row: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest key is kept.  NULL equals an empty
    text.  Rows that repeat a key with its text count in the group's size and
    are kept or dropped together.  Other columns aren't read.
    """
    named = name_texts(docs, key, text, block)
    same = [F.col("blocks"), F.coalesce("name.hash", F.lit(0)).alias("hash"), F.coalesce("name.rank", F.lit(0)).alias("rank")]
    named = named.select(key, *same, "text_sha256")
    groups = named.groupBy("blocks", "hash", "rank").agg(
        F.max(key).alias("keep_id"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["blocks", "hash", "rank"]).select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
