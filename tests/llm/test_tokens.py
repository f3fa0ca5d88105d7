"""Encoding, decoding, counting and packing of tokens against the tokenizer libraries."""

from __future__ import annotations

import functools
import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from monthfold.llm import byte_bpe, piece_counts, simple8b, token_files
from monthfold.llm.pieces import PieceEncoder
from monthfold.session import new_workspace

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

#: Made up for these tests: spaces in odd places, special strings, rare characters, no spaces at all.
TEXTS = [
    None, "", " ", "  ", "a  b", " a", "a ", "\t\n a", "a\x00b", "<s> x</s>", "▁a", "a▁b", "é", "中文 字",
    "we're it's 'tis", "12345 678", "🙂 x🙂", "　a", "\x1c \x1cb", "<|endoftext|> x", "aaaaaaaaa", "a" * 9000,
    "lorem" * 2000, "\n\n \n\n", "a   b    c  ", "x \u00a0 \u00a0", "x\n \u3000 y", "\n ", "\u00a0 \t",
]


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count: int) -> list[str]:
    dice = random.Random(7)
    return ["".join(dice.choice("ab  ce▁é🙂中\n.,'theinrs09") for _ in range(dice.randrange(70))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", b"old") for i, text in enumerate(TEXTS + random_texts(300))]
    return spark.createDataFrame(rows + rows[5:7], "doc_id long, text string, n_tokens string, token_ids binary")


def test_encoding_equals_the_library(docs, monkeypatch):
    tiktoken = pytest.importorskip("tiktoken")
    path = vocabulary_file(BYTE_RANKS)
    known = tiktoken.Encoding(
        "ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={}
    )
    rows = byte_bpe.encode_documents(docs, path, decoded="again").collect()
    assert len(rows) == docs.count()
    for row in rows:
        want = known.encode_ordinary(row.text or "")
        assert bytes(row.token_ids) == struct.pack(f"<{len(want)}I", *want)
        assert row.again == (row.text or "") and row.n_tokens == "kept"


def test_long_input_is_emitted_in_parts(monkeypatch):
    ranks = byte_bpe.read_ranks(vocabulary_file(BYTE_RANKS))
    whole, parts = byte_bpe.MergeTransducer(ranks), byte_bpe.MergeTransducer(ranks)
    monkeypatch.setattr(parts, "WINDOW", 200)
    for data in (b"abcde" * 900, b"thntinger" * 300, "é中".encode() * 400):
        assert parts.encode(data) == whole.encode(data)


def test_decoding_in_any_portions():
    data = "aé中🙂b".encode() + b"\xff\xe4\xb8"
    for size in range(1, len(data) + 1):
        stream = byte_bpe.Utf8Decoder()
        text = "".join(stream.feed(data[i : i + size]) for i in range(0, len(data), size)) + stream.close()
        assert text == data.decode("utf-8", "replace")


def test_decoding_a_table(spark, docs):
    path = vocabulary_file(BYTE_RANKS)
    encoded = byte_bpe.encode_documents(docs, path).drop("text")
    for row in byte_bpe.decode_documents(encoded, path).select("doc_id", "text").collect():
        assert row.text == ((TEXTS + random_texts(300))[row.doc_id] or "")
    none = spark.createDataFrame([(1, None)], "doc_id long, token_ids binary")
    assert byte_bpe.decode_documents(none, path).first().text is None


def test_counts_equal_the_library(spark, docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = vocabulary_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = TEXTS + random_texts(300)
    rows = piece_counts.count_tokens(docs, path, limit=50).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 50)
    assert piece_counts.count_tokens(docs.limit(0), path, limit=50).count() == 0


@pytest.mark.parametrize(
    "values",
    [
        [], [5], [0] * 3000, [2**64 - 1, 0, 2**60, 2**60 - 1],
        *(np.random.default_rng(bits).integers(0, 2**bits, 2500).tolist() for bits in (1, 4, 16, 33, 62)),
    ],
)
def test_packing_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    words, offsets, escaped = simple8b.pack(values)
    assert simple8b.unpack(words, offsets, escaped, len(values)).tolist() == values.tolist()
    if len(values) > simple8b.BLOCK:
        alone = words[offsets[1] : offsets[2]]
        length = min(len(values), 2 * simple8b.BLOCK) - simple8b.BLOCK
        block = simple8b.unpack(alone, offsets[1:3] - offsets[1], escaped, length)
        assert block.tolist() == values[simple8b.BLOCK :][:length].tolist()


def test_token_files_hold_all_documents_in_order(spark, docs, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary_file("byte_bpe_50k.json")
    model = tokenizers.Tokenizer.from_file(path)
    rows = docs.union(spark.createDataFrame([(None, "no key", "", b"")], docs.schema))
    encoder = functools.partial(token_files.json_encoder, path)
    frames = token_files.write_token_files(rows, new_workspace(spark, "test"), encoder, end_id=0)
    found = token_files.read_token_files(spark, frames).orderBy("start").collect()
    texts, start, last = TEXTS + random_texts(300), 0, -1
    assert len(found) == rows.count() and found[0].doc_id is None
    for row in found:
        text = "no key" if row.doc_id is None else texts[row.doc_id] or ""
        ids = [*model.encode(text, add_special_tokens=False).ids, 0]
        assert zlib.crc32(bytes(row.token_ids)) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert (row.start, row.n_tokens) == (start, len(ids)) and (row.doc_id or 0) >= last
        start, last = start + len(ids), row.doc_id or 0
    empty = token_files.write_token_files(docs.limit(0), new_workspace(spark, "test"), encoder, end_id=0)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_same_texts_in_batches_and_alone():
    encode = PieceEncoder(byte_bpe.vocabulary(vocabulary_file(BYTE_RANKS)).encode_pieces)
    texts = random_texts(50)
    together, counts = encode(pa.array(texts))
    alone = [encode(pa.array([text]))[0].tolist() for text in texts]
    assert [part.tolist() for part in np.split(together, np.cumsum(counts)[:-1])] == alone


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_white_space_stays_together(name):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(vocabulary_file(f"{name}.tiktoken"))
    known = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    dice = random.Random(5)
    parts = [" ", " ", "\u00a0", "\n", "\t", "\x1c", "\x85", "\u3000", "a", "B", "9", "!"]
    texts = ["".join(dice.choices(parts, k=dice.randrange(10))) for _ in range(3000)]
    ids, counts = PieceEncoder(byte_bpe.Vocabulary(ranks).encode_pieces)(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [known.encode_ordinary(t) for t in texts]


def test_merging_looks_up_only_new_pairs():
    class Ranks(dict):
        looked_up = 0

        def get(self, *key):
            self.looked_up += 1
            return super().get(*key)

    ranks = Ranks({b"a": 0, b"b": 1, b"ab": 2, b"abab": 3})
    assert byte_bpe.merge_by_rank(b"ab" * 100, ranks) == [b"abab"] * 50
    assert ranks.looked_up <= 3 * 200
