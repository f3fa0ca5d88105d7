"""Byte-level BPE as a transducer, and streaming decoding.

Merging by rank is equivalent to a local rule: a sequence of tokens is the
encoding of its bytes exactly when every token is, and every two neighbours
are, what merging makes of their own bytes.  That rule is a finite-state
transducer: it reads bytes and guesses where tokens begin.  ``MergeTransducer``
determinises it lazily, keeping the guesses still open as one state and
emitting the tokens that all guesses share; a guess stays open for no more
bytes than the longest token has.

``encode_documents`` and ``decode_documents`` apply both directions to tables.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from monthfold.llm.pieces import PieceEncoder, text_slices

#: How the vocabularies split text before merging: contractions, words, numbers, marks, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Bytes of text encoded or decoded at a time; arrays of their words take several times as much.
SLICE = 4 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file of lines "base64 token, space, rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def merge_by_rank(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Encode by merging the lowest-ranked pair, leftmost first, until none is left."""
    parts = [data[i : i + 1] for i in range(len(data))]
    none = float("inf")
    found = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while found and (lowest := min(found)) < none:
        at = found.index(lowest)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del found[at]
        # Only the pairs on both sides of the merged part are new.
        for i in (at - 1, at):
            if 0 <= i < len(found):
                found[i] = ranks.get(parts[i] + parts[i + 1], none)
    return parts


class MergeTransducer:
    """Deterministic transducer from bytes to the tokens that merging by rank gives.

    A state stands for every token that may be open: it is the longest end of
    the input that begins some token, so there are no more states than token
    beginnings.  States and steps are made when first needed.  Beside the
    state, the transducer keeps the last token of the input up to each byte
    within the lookahead; tokens are emitted once every open guess shares them.
    """

    #: Bytes kept before emitting; any number above the longest token will do.
    WINDOW = 4096

    def __init__(self, ranks: dict[bytes, int], most_pairs: int = 200_000):
        self.ranks = ranks
        self._most = most_pairs
        self._beginnings = {token[:i] for token in ranks for i in range(1, len(token) + 1)}
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._fits: dict[int, bool] = {}
        self._numbers = {b"": 0}
        self._open = [b""]
        self._endings: list[list[tuple[int, int]]] = [[]]
        self._steps: dict[int, int] = {}

    def _step(self, state: int, byte: int) -> int:
        grown = self._open[state] + bytes((byte,))
        while grown not in self._beginnings:
            grown = grown[1:]
        if grown not in self._numbers:
            self._numbers[grown] = len(self._open)
            self._open.append(grown)
            ends = (grown[i:] for i in range(len(grown)))
            self._endings.append(
                [(len(t), self.ranks[t]) for t in ends if t in self.ranks and merge_by_rank(t, self.ranks) == [t]]
            )
        self._steps[state << 8 | byte] = found = self._numbers[grown]
        return found

    def _fit(self, pair: int) -> bool:
        """Whether merging keeps two tokens apart; ``pair`` holds both ranks."""
        if len(self._fits) > self._most:
            self._fits.clear()
        both = [self._tokens[pair >> 32], self._tokens[pair & 0xFFFFFFFF]]
        self._fits[pair] = found = merge_by_rank(b"".join(both), self.ranks) == both
        return found

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one pre-token."""
        if data in self.ranks:
            return [self.ranks[data]]
        steps, endings, fits = self._steps, self._endings, self._fits
        out: list[int] = []
        # The last token up to each byte, and its length; -1 where the input begins.
        last, sizes, state, held, window = [-1], [0], 0, 1, self.WINDOW
        for byte in data:
            try:
                state = steps[state << 8 | byte]
            except KeyError:
                state = self._step(state, byte)
            for size, token in endings[state]:
                if size > held:
                    continue
                before = last[held - size]
                if before >= 0:
                    pair = before << 32 | token
                    try:
                        fit = fits[pair]
                    except KeyError:
                        fit = self._fit(pair)
                    if not fit:
                        continue
                last.append(token)
                sizes.append(size)
                break
            held = len(last)
            if held > window:
                out += self._emit(last, sizes, len(self._open[state]))
                held = len(last)
        at, tail = len(last) - 1, []
        while sizes[at]:
            tail.append(last[at])
            at -= sizes[at]
        return out + tail[::-1]

    @staticmethod
    def _emit(last: list[int], sizes: list[int], reach: int) -> list[int]:
        """Cut off and return the tokens shared by all guesses that are still open."""
        places = {len(last) - 1 - back for back in range(reach + 1)}
        while len(places) > 1:
            end = max(places)
            places.remove(end)
            places.add(end - sizes[end])
        (end,) = places
        at, tokens = end, []
        while sizes[at]:
            tokens.append(last[at])
            at -= sizes[at]
        del last[:end], sizes[:end]
        sizes[0] = 0
        return tokens[::-1]


class Utf8Decoder:
    """Incremental UTF-8 decoding: ``feed`` bytes in any portions, then ``close``.

    The state is how many continuation bytes the character at the end of the
    input still lacks; its bytes are held back until they arrive.  Bytes that
    can't be UTF-8 become U+FFFD.
    """

    def __init__(self) -> None:
        self._held = b""

    @staticmethod
    def _unfinished(data: bytes) -> int:
        """Bytes at the end of ``data`` that begin a character without ending it."""
        for back in range(1, min(4, len(data) + 1)):
            byte = data[-back]
            if byte & 0xC0 == 0x80:
                continue
            needs = 2 if 0xC2 <= byte <= 0xDF else 3 if byte & 0xF0 == 0xE0 else 4 if 0xF0 <= byte <= 0xF4 else 1
            return back if needs > back else 0
        return 0

    def feed(self, data: bytes) -> str:
        data = self._held + data
        ready = len(data) - self._unfinished(data)
        self._held = data[ready:]
        return data[:ready].decode("utf-8", "replace")

    def close(self) -> str:
        held, self._held = self._held, b""
        return held.decode("utf-8", "replace")


class Vocabulary:
    """The tokens of a rank file, for both directions."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = MergeTransducer(ranks)
        self.pattern = regex.compile(SPLIT_PATTERN)
        size = max(ranks.values()) + 1
        self._tokens = [b""] * size
        for token, rank in ranks.items():
            self._tokens[rank] = token

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        encode, split = self.transducer.encode, self.pattern.findall
        return [[i for part in split(piece) for i in encode(part.encode())] for piece in pieces]

    def decode(self, ids: np.ndarray, portion: int = 1 << 16) -> Iterator[str]:
        """The text of a sequence of ids, in portions."""
        stream = Utf8Decoder()
        for start in range(0, len(ids), portion):
            yield stream.feed(b"".join(map(self._tokens.__getitem__, ids[start : start + portion].tolist())))
        yield stream.close()


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per worker process and file."""
    return Vocabulary(read_ranks(path))


def _add_columns(df: DataFrame, new: dict[str, T.DataType], slices, fill, start) -> DataFrame:
    """``df`` with the columns that ``fill`` computes for ``slices`` of record batches.

    ``start`` makes what a task keeps from slice to slice; ``fill`` gets it too.
    """
    kept = [field for field in df.schema.fields if field.name not in new]
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in new.items()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = start()
        for batch in batches:
            for part in slices(batch):
                columns = [part.column(field.name) for field in kept]
                yield pa.RecordBatch.from_arrays(columns + fill(part, own), names=schema.names)

    return df.mapInArrow(run, schema)


def encode_documents(
    docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """Every row of ``docs`` with the token ids of its whole text.

    Ids are binary: little-endian unsigned 32-bit integers.  NULL and empty
    texts have none.  ``decoded`` names a column for the text that the ids
    decode to, for checking; it may be ``text`` itself.  Repeated rows stay;
    other columns pass through, except ones already named like a new one,
    which are replaced.  ``ranks_path`` is a file every worker can open.
    """

    def fill(part: pa.RecordBatch, encode: PieceEncoder) -> list[pa.Array]:
        numbers, counts = encode(part.column(text))
        ends = np.concatenate([[0], np.cumsum(counts)])
        data = numbers.astype("<u4")
        offsets = pa.py_buffer((4 * ends).astype(np.int32).tobytes())
        columns = [pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(data.tobytes())])]
        if decoded:
            known = vocabulary(ranks_path)
            columns.append(pa.array(["".join(known.decode(data[a:b])) for a, b in zip(ends, ends[1:])], pa.string()))
        return columns

    new = {ids: T.BinaryType()} | ({decoded: T.StringType()} if decoded else {})
    return _add_columns(
        docs, new, lambda batch: text_slices(batch, text, SLICE), fill, lambda: PieceEncoder(vocabulary(ranks_path).encode_pieces)
    )


def decode_documents(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Every row with the text its token ids stand for; NULL ids give NULL."""

    def fill(part: pa.RecordBatch, known: Vocabulary) -> list[pa.Array]:
        packed = part.column(ids).to_pylist()
        texts = [None if x is None else "".join(known.decode(np.frombuffer(x, dtype="<u4"))) for x in packed]
        return [pa.array(texts, pa.string())]

    return _add_columns(encoded, {text: T.StringType()}, lambda batch: text_slices(batch, ids, SLICE), fill, lambda: vocabulary(ranks_path))
