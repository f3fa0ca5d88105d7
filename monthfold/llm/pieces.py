"""Cutting batches of texts into pieces that tokenizers treat independently.

Texts repeat their words, so tokenizers here run once per distinct piece of a
batch and the results are gathered back into texts with array operations.  A
piece runs from one space to the next and keeps its leading space, so joining
a text's pieces gives the text back.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Before a space beside a character that isn't white: byte-level pre-tokenizers keep
#: all other white space together, and attach its last space to the next word.
BESIDE_WORDS = re.compile(r"(?<=\S)(?= )|(?= \S)")
#: Texts with a space that has white space, or the text's end, on both sides.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
INSIDE_WHITE = rf"{_WHITE} (?:{_WHITE}|\z)"
#: Before a run of spaces: for vocabularies that have pieces of several spaces.
BEFORE_SPACES = re.compile(r"(?<=[^ ])(?= )")


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``max_bytes`` at most (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def cut(texts: pa.Array, where: re.Pattern, unless: str = "  ") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, every text's pieces as indexes into them, and pieces per text.

    Texts are cut before every space, but those that match ``unless`` are cut at
    ``where``.  NULL is an empty text.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.split_pattern(texts, " ")
    counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    words = coded.dictionary.to_pylist()
    heads = np.cumsum(counts) - counts
    first, place = np.unique(codes[heads], return_inverse=True)
    codes[heads] = len(words) + place
    pieces = [" " + word for word in words] + [words[i] for i in first]

    runs = np.flatnonzero(pc.match_substring_regex(texts, unless).to_numpy(zero_copy_only=False))
    if len(runs):
        known = {piece: i for i, piece in enumerate(pieces)}
        rows = np.split(codes, heads[1:]) if len(heads) else []
        for row in runs:
            own = [known.setdefault(piece, len(known)) for piece in where.split(texts[int(row)].as_py()) if piece]
            rows[row] = np.array(own, dtype=np.int64)
            counts[row] = len(own)
        codes = np.concatenate(rows)
        # Pieces that two words share keep the place of the later one.
        pieces = pieces + [piece for piece, i in known.items() if i >= len(pieces)]
    return pieces, codes, counts


def gather(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Join the runs of ``values`` (``lengths`` each, in order) that ``codes`` names."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[codes]
    shift = starts[codes] - (np.cumsum(taken) - taken)
    return values[np.arange(int(taken.sum())) + np.repeat(shift, taken)]


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each row's values, where row i owns the next ``counts[i]`` of them."""
    ends = np.cumsum(counts)
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[ends - counts]


class PieceMemory:
    """What was computed for pieces seen before, about ``most_bytes`` at most.

    When half of that is new, the pieces not used since the last time are
    forgotten, so frequent pieces stay and memory doesn't grow with the data.
    Make one for each task: worker processes live on, and would add them up.
    """

    #: Bytes that a piece takes beside its own text: two objects and a place in a table.
    OVERHEAD = 200

    def __init__(self, most_bytes: int = 48 << 20):
        self._most, self._new, self._recent, self._older = most_bytes // 2, 0, {}, {}

    def look_up(self, pieces: list[str], compute: Callable[[list[str]], list]) -> list:
        """A value for each piece; ``compute`` gives those of the pieces not known."""
        if self._new > self._most:
            self._older, self._recent, self._new = self._recent, {}, 0
        recent, older = self._recent, self._older
        missing = [piece for piece in pieces if piece not in recent]
        self._new += self.OVERHEAD * len(missing) + sum(map(len, missing))
        if older:
            recent.update((piece, older[piece]) for piece in missing if piece in older)
            missing = [piece for piece in missing if piece not in recent]
        recent.update(zip(missing, compute(missing), strict=True))
        return [recent[piece] for piece in pieces]


class PieceEncoder:
    """Encodes batches of texts piece by piece; ``encode`` turns new pieces into ids."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most_bytes: int = 48 << 20):
        self._encode, self._memory = encode, PieceMemory(most_bytes)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        pieces, codes, counts = cut(texts, BESIDE_WORDS, INSIDE_WHITE)
        packed = self._memory.look_up(
            pieces, lambda new: [array("I", ids).tobytes() for ids in self._encode(new)]
        )
        lengths = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        ids = gather(np.frombuffer(b"".join(packed), dtype=np.uint32), lengths, codes)
        return ids, sums(lengths[codes], counts)
