"""Token counts by a score-ranked piece vocabulary, without making the tokens.

``RankMerger`` merges a whole batch of character sequences at once: they lie
end to end in flat numpy arrays, every round finds each sequence's
lowest-ranked pair and merges all its occurrences, and sequences without a
mergeable pair are finished.  What is left of a sequence are its tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from monthfold.llm.pieces import BEFORE_SPACES, PieceMemory, cut, sums, text_slices

#: Stands for a space inside the vocabulary's pieces.
SPACE = "▁"


class RankMerger:
    """Counts the symbols that merging by rank leaves of each sequence.

    ``pieces`` lists the mergeable pieces, best first.  A character that is no
    piece itself counts as its UTF-8 bytes when ``byte_fallback`` holds, else
    as one unknown symbol.
    """

    def __init__(self, pieces: list[str], byte_fallback: bool = True):
        rank = {piece: i for i, piece in enumerate(pieces)}
        letters = sorted({ch for piece in pieces for ch in piece})
        symbols = {ch: i for i, ch in enumerate(letters)}
        for piece in pieces:
            symbols.setdefault(piece, len(symbols))
        self._characters = np.full(0x110000, -1, dtype=np.int32)
        for ch in letters:
            self._characters[ord(ch)] = symbols[ch]
        self._known = np.array([s in rank for s in symbols])
        self._fallback = byte_fallback
        pairs = [
            (symbols[piece[:i]], symbols[piece[i:]], rank[piece], symbols[piece])
            for piece in pieces
            for i in range(1, len(piece))
            if piece[:i] in symbols and piece[i:] in symbols
        ]
        left, right, ranks, made = np.array(pairs, dtype=np.int64).reshape(-1, 4).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], 0)
        self._made = np.append(made[order], 0)
        self._none = len(pieces)
        seen = {a + b for piece in pieces for a, b in zip(piece, piece[1:])}
        self._neighbours = np.array(sorted(ord(a) << 32 | ord(b) for a, b in seen), dtype=np.int64)

    def count(self, sequences: list[str]) -> np.ndarray:
        """Symbols left of each sequence."""
        lengths = np.fromiter(map(len, sequences), dtype=np.int64, count=len(sequences))
        points = np.frombuffer("".join(sequences).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(sequences)), lengths)
        if not len(points):
            return np.zeros(len(sequences), dtype=np.int64)
        # Between characters that no piece has side by side nothing merges: a
        # long sequence falls apart there into short ones.
        near = np.isin(points[:-1] << 32 | points[1:], self._neighbours)
        near &= owner[:-1] == owner[1:]
        part = np.concatenate([[0], np.cumsum(~near)])

        symbols = self._characters[points]
        whole = np.where(symbols >= 0, self._known[symbols], False)
        width = np.ones(len(points), dtype=np.int64)
        if self._fallback:
            width = np.where(whole, 1, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        done = np.zeros(len(sequences), dtype=np.int64)
        while len(symbols):
            ranks, made = self._pairs(symbols, part)
            heads = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            best = np.minimum.reduceat(ranks, heads)
            sizes = np.diff(np.append(heads, len(symbols)))
            best_here = np.repeat(best, sizes)
            active = best_here < self._none
            np.add.at(done, owner[~active], width[~active])
            merge = (ranks == best_here) & active
            merge &= ~self._overlaps(merge)
            symbols = np.where(merge, made, symbols)
            width = np.where(merge, 1, width)
            keep = active & ~np.concatenate([[False], merge[:-1]])
            symbols, width, part, owner = symbols[keep], width[keep], part[keep], owner[keep]
        return done

    def _pairs(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of every symbol's pair with the next one, and the symbol they make."""
        keys = np.full(len(symbols), -1, dtype=np.int64)
        joined = (part[:-1] == part[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        keys[:-1][joined] = symbols[:-1][joined].astype(np.int64) << 32 | symbols[1:][joined]
        at = np.searchsorted(self._keys, keys)
        found = self._keys[at] == keys
        return np.where(found, self._ranks[at], self._none), self._made[at]

    @staticmethod
    def _overlaps(merge: np.ndarray) -> np.ndarray:
        """Of neighbouring merges, such as in "aaa", every second one, from the left."""
        at = np.arange(len(merge))
        run_start = np.maximum.accumulate(np.where(merge, -1, at)) + 1
        return merge & ((at - run_start) % 2 == 1)


class PieceCounter:
    """Counts the tokens of whole texts, merging each distinct word once."""

    def __init__(self, pieces: list[str], byte_fallback: bool):
        self._merger = RankMerger(pieces, byte_fallback)
        self._memory = PieceMemory()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        # The vocabulary sees every text with a space before it.
        pieces, codes, counts = cut(pc.binary_join_element_wise("", texts, " "), BEFORE_SPACES)
        tokens = self._memory.look_up(
            pieces, lambda new: self._merger.count([piece.replace(" ", SPACE) for piece in new]).tolist()
        )
        return np.where(empty, 0, sums(np.array(tokens, dtype=np.int64)[codes], counts))


@functools.lru_cache(maxsize=2)
def counter(model_path: str) -> PieceCounter:
    """One counter per worker process and model file.

    The model must leave text as it is but for spaces, as its own normaliser shows.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    sample = "A  b½\tﬁ "
    if model.normalize(sample) != SPACE + sample.replace(" ", SPACE):
        raise ValueError("the vocabulary normalises texts in a way that is not supported")
    usual = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    usual.sort(key=lambda i: -model.get_score(i))
    return PieceCounter([model.id_to_piece(i) for i in usual], any(map(model.is_byte, range(model.get_piece_size()))))


def count_tokens(
    docs: DataFrame, model_path: str, limit: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its key, UTF-8 bytes, tokens, and whether these exceed ``limit``.

    NULL and empty texts have no bytes and no tokens.  Repeated rows are
    counted each; other columns are not read.
    """
    schema = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("over_limit", T.BooleanType()),
        ]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_path)
        for batch in batches:
            for part in text_slices(batch, text):
                tokens = count(part.column(text))
                sizes = pc.fill_null(pc.cast(pc.binary_length(part.column(text)), pa.int64()), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), sizes, pa.array(tokens), pa.array(tokens > limit)], names=schema.names
                )

    return docs.select(key, text).mapInArrow(run, schema)
