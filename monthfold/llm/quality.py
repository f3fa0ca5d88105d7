"""Text quality by logistic regression on hashed word n-grams.

Features are words, their shapes (``Xx`` for a capitalised word, with its
marks), pairs of neighbouring words and of their shapes, and whether a word
repeats the one before.  They are hashed into a fixed number of weights, which are learned by
follow-the-regularised-leader updates, one text at a time; a score is a sparse
dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthfold.llm.pieces import BEFORE_SPACES, PieceMemory, cut, text_slices

BITS = 18
#: Bytes of text turned into features at a time; the features take about thirty times as much.
SLICE = 2 << 20
#: Weight of the constant feature.
CONSTANT = 0
_SHAPES = (
    (re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), "X"),
    (re.compile(r"[^\W\d_X]+"), "x"),
    (re.compile(r"\d+"), "9"),
    (re.compile(r"(.)\1+"), r"\1"),
)


def _bucket(text: str) -> int:
    return 1 + zlib.crc32(text.encode("utf-8", "replace")) % ((1 << BITS) - 1)


def _describe(words: list[str]) -> list[int]:
    """Hashes of each word without its marks and, above it, of its shape."""
    out = []
    for word in words:
        word = shape = word.strip()
        for pattern, sign in _SHAPES:
            shape = pattern.sub(sign, shape)
        out.append(_bucket("shape " + shape) << BITS | _bucket("word " + word.lower().strip(".,;:!?\"'()")))
    return out


def _pairs(numbers: np.ndarray, factor: int) -> np.ndarray:
    """The weight number of each feature together with the one before it; ``factor`` keeps kinds of pairs apart."""
    return 1 + (np.roll(numbers, 1) * factor + numbers) % ((1 << BITS) - 1)


class Features:
    """Turns texts into features: ``(text number, weight number, value)`` arrays."""

    def __init__(self) -> None:
        self._memory = PieceMemory()
        self._again = _bucket("again")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = pc.utf8_trim(pc.replace_substring_regex(pc.fill_null(texts, ""), r"\s+", " "), " ")
        pieces, codes, counts = cut(texts, BEFORE_SPACES)
        known = np.array(self._memory.look_up(pieces, _describe), dtype=np.int64)[codes]
        words, shapes = known & (1 << BITS) - 1, known >> BITS
        owner = np.repeat(np.arange(len(texts)), counts)
        first = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)]
        again = ~first & (words == np.roll(words, 1))
        pairs = [_pairs(words, 998_244_353)[~first], _pairs(shapes, 1_000_003)[~first]]
        features = np.concatenate([words, shapes, *pairs, np.full(again.sum(), self._again)])
        owners = np.concatenate([owner, owner, owner[~first], owner[~first], owner[again]])
        return owners, features, 1.0 / counts[owners]


def score_texts(features: Features, weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text."""
    owners, numbers, values = features(texts)
    total = np.bincount(owners, weights[numbers] * values, minlength=len(texts))
    return 1.0 / (1.0 + np.exp(-np.clip(total + weights[CONSTANT], -35, 35)))


class Learner:
    """Follow-the-regularised-leader with a learning rate per weight."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, numbers: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update; ``numbers`` are different from each other."""
        weights = self.weights(numbers)
        score = 1.0 / (1.0 + np.exp(-np.clip(weights @ values, -35, 35)))
        gradient = (score - label) * values
        squares = gradient * gradient
        step = (np.sqrt(self.n[numbers] + squares) - np.sqrt(self.n[numbers])) / self.alpha
        self.z[numbers] += gradient - step * weights
        self.n[numbers] += squares


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_examples: int = 16_000,
    most_bytes: int = 128 << 20,
    passes: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> np.ndarray:
    """Weights learned from at most ``most_examples`` labelled texts, chosen by a hash of their keys.

    The examples meet in one task.  Their number bounds it, and ``most_bytes``:
    once the texts hold that much, further ones that don't fit are left out.  Labels other
    than 0 and 1 are left out; without labels all weights are zero and every
    score is one half.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(most_examples)
    )
    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("key", "text", "label")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("key", "text"))
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, learner, examples, room = Features(), Learner(), [], most_bytes
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                if part.nbytes > room:
                    continue
                room -= part.nbytes
                owners, numbers, values = features(part.column("text"))
                keys, place = np.unique(owners << BITS | numbers, return_inverse=True)
                values = np.bincount(place, values, minlength=len(keys))
                cuts = np.searchsorted(keys >> BITS, np.arange(part.num_rows + 1))
                for i, target in enumerate(part.column("label").to_pylist()):
                    own = slice(cuts[i], cuts[i + 1])
                    examples.append(
                        (
                            np.append(keys[own] & (1 << BITS) - 1, CONSTANT).astype(np.int32),
                            np.append(values[own], 1.0).astype(np.float32),
                            target,
                        )
                    )
        for _ in range(passes):
            for numbers, values, target in examples:
                learner.learn(numbers, values.astype(np.float64), target)
        weights = learner.weights()
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["number", "weight"])

    weights = np.zeros(1 << BITS)
    for number, weight in rows.mapInArrow(run, "number long, weight double").collect():
        weights[number] = weight
    return weights


def score_documents(
    docs: DataFrame, weights: np.ndarray, text: str = "text", score: str = "score"
) -> DataFrame:
    """Every row of ``docs`` with the probability that its whole text has label 1.

    Empty and NULL texts get the score that the constant alone gives.  A column
    already named like ``score`` is replaced; other columns pass through.
    """
    kept = [field for field in docs.schema.fields if field.name != score]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            for part in text_slices(batch, text, SLICE):
                scores = pa.array(score_texts(features, shared.value, part.column(text)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(field.name) for field in kept] + [scores],
                    names=[field.name for field in kept] + [score],
                )

    return docs.select(*(F.col(f"`{field.name}`") for field in kept)).mapInArrow(
        run, T.StructType([*kept, T.StructField(score, T.DoubleType())])
    )
