"""Token ids in binary files: written in key order, read back by document.

A file is a row of frames.  A frame holds whole documents, about ``FRAME_IDS``
ids of them: a header, the documents' keys and lengths, and their ids packed
in 64-bit words (``simple8b``).  An index table names every frame with its
place, so any of them can be read alone.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthfold.llm import shared_files, simple8b
from monthfold.llm.pieces import PieceEncoder, PieceMemory, text_slices

FRAME_IDS = 1 << 20
MAGIC = b"TOK8"
#: Magic, documents, ids, blocks, words, escaped values.
HEADER = struct.Struct("<4s4xQQQQQ")
#: Stands for a NULL key.
NO_KEY = np.iinfo(np.int64).min


def byte_letters() -> dict[int, int]:
    """The letters that byte-level vocabularies write for bytes that can't be printed."""
    hidden = [byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()]
    return {byte: 256 + place for place, byte in enumerate(hidden)}


class WordModel:
    """Ids of pieces by a byte-level ``tokenizers`` file.

    A Latin word at the start of a piece, with nothing or a mark after it, is
    always tokenised by itself, so it goes straight to the file's merges.  The
    marks, and all other pieces, go through the whole tokenizer once.
    """

    WORD_AND_REST = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[^\w\s']|\Z))?(.*)", re.DOTALL)
    LETTERS = byte_letters()
    SPACE = chr(LETTERS[ord(" ")])

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_file(path)
        self._merges = self._whole.model
        self._rests = PieceMemory()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> list[int]:
        if word.isascii():
            shown = word.replace(" ", self.SPACE)
        else:
            shown = word.encode().decode("latin-1").translate(self.LETTERS)
        return [token.id for token in self._merges.tokenize(shown)]

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        parts = [self.WORD_AND_REST.match(piece).groups("") for piece in pieces]
        rests = list({rest: None for _, rest in parts})
        ids = dict(zip(rests, self._rests.look_up(rests, self._encode)))
        return [self._word(word) + ids[rest] for word, rest in parts]


@functools.lru_cache(maxsize=2)
def json_encoder(path: str) -> PieceEncoder:
    """Encoder of a ``tokenizers`` file, one per worker process.

    Its pre-tokenizer must start a new piece at every space before a word and
    at every mark after it, as byte-level ones do.
    """
    return PieceEncoder(WordModel(path), most_bytes=128 << 20)


def frame_bytes(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    words, offsets, escaped = simple8b.pack(ids)
    head = HEADER.pack(MAGIC, len(keys), len(ids), len(offsets) - 1, len(words), len(escaped))
    parts = (keys.astype("<i8"), lengths.astype("<u8"), words.astype("<u8"), escaped.astype("<u8"), offsets.astype("<u4"))
    return head + b"".join(part.tobytes() for part in parts)


def read_frame(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, lengths and ids of one frame."""
    magic, docs, count, blocks, n_words, n_escaped = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a frame of token ids")
    at, parts = HEADER.size, []
    for kind, size in (("<i8", docs), ("<u8", docs), ("<u8", n_words), ("<u8", n_escaped), ("<u4", blocks + 1)):
        parts.append(np.frombuffer(data, dtype=kind, count=size, offset=at))
        at += parts[-1].nbytes
    keys, lengths, words, escaped, offsets = parts
    return keys, lengths.astype(np.int64), simple8b.unpack(words, offsets, escaped, count)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Callable[[], PieceEncoder],
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in ascending key order.

    Returns the index, itself a table under ``folder``: file, frame offset and
    size, documents and ids of the frame, and the ids before it in all files.
    NULL texts are empty; a NULL key comes first; rows with equal keys follow
    each other in the order of their texts' hashes.  Other columns aren't read.
    """
    rows = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", F.xxhash64("text"))
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(), TaskContext.get().partitionId()
        path = out = None
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        index, waiting, offset, before = [], 0, 0, 0

        def flush() -> None:
            nonlocal held, waiting, offset, before
            data = frame_bytes(*(np.concatenate(x) for x in zip(*held)))
            out.write(data)
            index.append((path, part, offset, len(data), sum(len(k) for k, _, _ in held), waiting, before))
            offset, before = offset + len(data), before + waiting
            held, waiting = [], 0

        for batch in batches:
            for rows in text_slices(batch, "text", 8 << 20):
                if out is None:
                    path, out = shared_files.create(f"{folder}/files", ".tok")
                ids, counts = encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                keys = rows.column("key").fill_null(int(NO_KEY)).to_numpy()
                held.append((keys, counts + 1, ids))
                waiting += len(ids)
                if waiting >= FRAME_IDS:
                    flush()
        if held:
            flush()
        if out is not None:
            out.close()
            columns = [pa.array(x) for x in zip(*index)]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "part", "offset", "size", "docs", "ids", "before"])

    schema = "path string, part long, offset long, size long, docs long, ids long, before long"
    rows.mapInArrow(run, schema).write.parquet(f"{folder}/frames")
    frames = docs.sparkSession.read.schema(schema).parquet(f"{folder}/frames")
    # One row per file, so a single task can add them up.
    files = frames.groupBy("part").agg(F.sum("ids").alias("file_ids"))
    earlier = F.sum("file_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return frames.join(files, "part").select(
        "path", "offset", "size", "docs", "ids", (F.col("earlier") + F.col("before")).alias("start")
    )


def read_token_files(spark: SparkSession, frames: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents of the given frames: key, start, n_tokens and token_ids.

    ``start`` counts the ids of all documents before; ``token_ids`` are binary,
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                with shared_files.open_at(frame["path"]) as source:
                    source.seek(frame["offset"])
                    keys, lengths, ids = read_frame(source.read(frame["size"]))
                ends = np.cumsum(lengths)
                data = ids.astype("<u4").tobytes()
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=keys == NO_KEY),
                        pa.array(ends - lengths + frame["start"]),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(keys), [None, offsets, pa.py_buffer(data)]),
                    ],
                    names=[key, "start", "n_tokens", "token_ids"],
                )

    # Frames are about equal in size; their rows are too small for Spark to tell.
    spread = frames.repartition(max(1, frames.count() // 4), "path", "offset")
    return spread.mapInArrow(run, f"{key} long, start long, n_tokens long, token_ids binary")
