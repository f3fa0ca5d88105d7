"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Candidates come from covering locality-sensitive hashing: structured bit masks
of which, for any few differing bits, at least one masks them all out.  So
every pair of fingerprints within the radius meets in some table, and none is
missed.  Equal fingerprints are joined first; only different ones are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthfold.llm.components import connected_components
from monthfold.llm.pieces import text_slices
from monthfold.session import new_workspace

SEED = 42
#: Fingerprints compared directly; larger buckets are first divided by finer masks.
DIRECT = 2048
_LANES = np.uint64(0x0101010101010101)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` of which one avoids any ``radius`` of them.

    Every bit gets a non-zero code of ``radius + 1`` binary digits.  Each mask
    belongs to a non-zero vector and holds the bits whose code has odd overlap
    with it; for ``radius`` codes some vector has even overlap with all.
    """
    codes = (1 << radius + 1) - 1
    return [
        sum(1 << bit for i, bit in enumerate(bits) if ((1 + i % codes) & vector).bit_count() % 2)
        for vector in range(1, codes + 1)
    ]


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of all words together if they are fewer."""
    words = text.lower().split()
    if len(words) < length:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, which owns the next ``counts[i]`` hashes: the bits set in over half of them."""
    out = np.zeros(len(counts), dtype=np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    # Eight counters share a word, so at most 255 hashes are added at a time.
    parts = -(-counts[some] // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(counts[some]) - counts[some], parts)
    starts = starts + 255 * (np.arange(len(starts)) - np.repeat(first, parts))
    for bit in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & _LANES, starts)
        totals = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        over = 2 * totals > counts[some][:, None]
        out[some] |= (over.astype(np.uint64) << np.arange(bit, 64, 8, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return out


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key and ``fingerprint``, a 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case.  Texts
    without words, NULL among them, have fingerprint zero.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 8 << 20):
                texts = part.column(text).fill_null("").cast(pa.binary()).to_pylist()
                hashes = [shingle_hashes(t, shingle) for t in texts]
                counts = np.fromiter(map(len, hashes), dtype=np.int64, count=len(hashes))
                bits = majority_bits(np.concatenate(hashes), counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(bits.view(np.int64))], names=[key, "fingerprint"]
                )

    schema = T.StructType([docs.schema[key], T.StructField("fingerprint", T.LongType())])
    return docs.select(key, text).mapInArrow(run, schema)


def bucket_links(prints: np.ndarray, free: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect different fingerprints exactly as all pairs within ``radius`` do.

    Yields arrays of positions.  ``free`` has the bits in which the fingerprints may differ.
    """
    if len(prints) <= DIRECT:
        left = np.arange(len(prints))
        while len(left):
            root, ready, left = left[0], left[:1], left[1:]
            found = []
            while len(ready) and len(left):
                near = np.bitwise_count(prints[left] ^ prints[ready[0]]) <= radius
                found.append(left[near])
                ready, left = np.concatenate([ready[1:], left[near]]), left[~near]
            members = np.concatenate(found) if found else left[:0]
            if len(members):
                yield np.full(len(members), root), members
        return
    for mask in covering_masks([bit for bit in range(64) if free >> bit & 1], radius):
        keys = prints & np.uint64(mask)
        order = np.argsort(keys, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            if len(group) > 1:
                for a, b in bucket_links(prints[group], free & ~mask, radius):
                    yield group[a], group[b]


def _link_buckets(masks: list[int], radius: int):
    everything = (1 << 64) - 1

    def links(table: int, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in bucket_links(np.ascontiguousarray(prints).view(np.uint64), everything & ~masks[table], radius):
            yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by table and bucket; the last bucket of a batch may go on in the next."""
        held = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
            cuts = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
            if not len(cuts):
                continue
            starts = np.concatenate([[0], cuts[:-1]])
            for i in np.flatnonzero(cuts - starts > 1):
                table, _, prints = held[:, starts[i] : cuts[i]]
                yield from links(int(table[0]), prints)
            held = held[:, cuts[-1] :]
        if held is not None and held.shape[1] > 1:
            table, _, prints = held
            yield from links(int(table[0]), prints)

    return run


def near_duplicates(
    docs: DataFrame, shingle: int, radius: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: key, fingerprint, and the smallest key reachable by links.

    Texts whose fingerprints differ in at most ``radius`` bits are linked; texts
    without words are all linked with each other.  Keys are whole numbers;
    repeated rows get equal results, and other columns aren't read.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "simhash")
    fingerprints(docs, shingle, key, text).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("smallest"))
    masks = covering_masks(list(range(64)), radius)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    buckets = F.explode(
        F.array(
            *(
                F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bucket"))
                for i, mask in enumerate(signed)
            )
        )
    )
    rows = (
        nodes.select(buckets.alias("at"), "fingerprint")
        .select("at.table", "at.bucket", "fingerprint")
        .repartition("table", "bucket")
        .sortWithinPartitions("table", "bucket")
    )
    parts = connected_components(rows.mapInArrow(_link_buckets(masks, radius), "a long, b long"))
    nodes = nodes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = nodes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = nodes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(key, "fingerprint", "component_id")
