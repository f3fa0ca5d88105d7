"""Approximate nearest neighbours by inverted files of pivots.

Every vector is represented by the order in which it sees its nearest pivots.
It is posted, with its place in that order, in the inverted file of each of them.
A query reads the files of its own nearest pivots only and adds up how far the
places lie apart (the footrule); a vector that a file doesn't name counts as one
place behind all that it could have there.  The nearest by this sum are compared exactly.

Pivots come in pairs: a vector of the table and its opposite.  What lies far from
the one lies near the other, so short lists also tell what a vector is far from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.session import new_workspace

#: Pairs of opposite pivots; a pivot's place fits in a byte.
PAIRS = 127
#: Bytes of the vectors that share inverted files; a task searches them together.
SEGMENT_BYTES = 8 << 20
#: Queries that one pass over the index answers; they travel with its tasks.
QUERY_BLOCK = 2048


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _nearest_pivots(units: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Each vector's ``count`` nearest pivots in order; equally near ones keep their own order."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :count]


def _post(order: np.ndarray, pivots: int) -> tuple[list[bytes], list[bytes]]:
    """The inverted file of every pivot: numbers of the vectors posted there, and the pivot's place for each."""
    by_pivot = np.argsort(order, axis=None, kind="stable")
    cuts = np.searchsorted(order.ravel()[by_pivot], np.arange(1, pivots))
    members, places = np.divmod(by_pivot, order.shape[1])
    return tuple(
        [part.tobytes() for part in np.split(column, cuts)] for column in (members.astype("<u4"), places.astype("u1"))
    )


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (``id``, ``vector``) with a key and a vector that has a direction: no NULL, no infinity, not all zero."""

    def number(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    value = F.col(vector).cast("array<double>")
    return vectors.select(F.col(key).cast("long").alias("id"), value.alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    )


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    compared: float = 0.25,
    key: str = "vec_id",
    vector: str = "embedding",
    pairs: int = PAIRS,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by cosine, without the query's own.

    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id.
    ``compared`` is the share of the vectors, by footrule, that are compared
    exactly, ties included.  Vectors that are NULL, zero, or hold NULL or
    non-finite components take no part, nor do rows without a key.  A vector's
    neighbours have its length; every length that occurs is searched by itself,
    with at most ``pairs`` pairs of pivots, chosen by a hash of their keys.  Repeated rows
    are candidates each; repeated queries count once.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors, key, vector), usable(queries, key, vector)
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for row in asked.select(F.size("vector").alias("size")).distinct().orderBy("size").collect():
        own = F.size("vector") == row.size
        found = found.union(_nearest(rows.where(own), asked.where(own), k, compared, pairs))
    return found


def _nearest(rows: DataFrame, asked: DataFrame, k: int, compared: float, pairs: int) -> DataFrame:
    """:func:`nearest` for usable vectors of one length."""
    spark = rows.sparkSession
    schema = "query_id long, vec_id long, score double"
    sample = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id", "vector").limit(pairs).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = np.array(sample)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points = np.concatenate([points, -points])
    # A vector is posted under the nearer half of the pivots: one of each pair, more or less.
    posted = len(points) // 2
    size = max(1, SEGMENT_BYTES // (8 * points.shape[1]))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                values = _matrix(part.column("vector"))
                units = values / np.linalg.norm(values, axis=1, keepdims=True)
                members, places = _post(_nearest_pivots(units, points, posted), len(points))
                ids = part.column("id").to_numpy().tobytes()
                segment = {"ids": ids, "vectors": values.tobytes(), "members": members, "places": places}
                yield pa.RecordBatch.from_pylist([segment])

    folder = new_workspace(spark, "pivots")
    segments = "ids binary, vectors binary, members array<binary>, places array<binary>"
    rows.mapInArrow(index, segments).write.parquet(f"{folder}/index")
    indexed = spark.read.schema(segments).parquet(f"{folder}/index")

    blocks = -(-asked.count() // (QUERY_BLOCK // 2))
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "vector").collect()
        part = list({row.id: row.vector for row in reversed(part)}.items())
        if part:
            found = indexed.mapInArrow(_search(part, points, posted, k, compared), schema)
            found.write.parquet(f"{folder}/found/block={block}")
    found = spark.createDataFrame([], schema)
    if blocks:
        found = spark.read.schema(schema).parquet(f"{folder}/found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(queries: list[tuple[int, list[float]]], pivots: np.ndarray, posted: int, k: int, compared: float):
    numbers = np.array([i for i, _ in queries])
    targets = np.array([v for _, v in queries], dtype=np.float64)
    lengths = np.linalg.norm(targets, axis=1)
    # A query reads a quarter as many files as a vector is posted in: its nearest pivots tell most.
    wanted = _nearest_pivots(targets / lengths[:, None], pivots, -(-posted // 4))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                ids = np.frombuffer(segment["ids"], dtype=np.int64)
                values = np.frombuffer(segment["vectors"]).reshape(len(ids), -1)
                norms = np.linalg.norm(values, axis=1)
                files = [
                    (np.frombuffer(members, "<u4").astype(np.intp), np.frombuffer(places, "u1").astype(np.int32))
                    for members, places in zip(segment["members"], segment["places"])
                ]
                share = min(len(ids), max(k + 1, int(np.ceil(compared * len(ids)))))
                out = []
                for number, target, length, order in zip(numbers, targets, lengths, wanted):
                    distance = _footrule([files[pivot] for pivot in order], posted, len(ids))
                    near = np.flatnonzero(distance <= np.partition(distance, share - 1)[share - 1])
                    near = near[ids[near] != number]
                    scores = np.einsum("ij,j->i", values[near], target) / (norms[near] * length)
                    best = np.lexsort((ids[near], -scores))[:k]
                    out.append((np.full(len(best), number), ids[near][best], scores[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*out)], names=["query_id", "vec_id", "score"]
                )

    return run


def _footrule(files: list[tuple[np.ndarray, np.ndarray]], posted: int, count: int) -> np.ndarray:
    """Each vector's distance from a query whose nearest pivots, in order, have these inverted files."""
    total = np.zeros(count, dtype=np.int32)
    for place, (members, places) in enumerate(files):
        # Relative to a vector that the file doesn't name, which has place ``posted``.
        total[members] += np.abs(places - place) - (posted - place)
    return total
