"""The operators applied to the tables of a data folder, with production settings.

Every job takes a session and the folder and returns a DataFrame.  Vocabulary
files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.llm import (
    block_naming,
    byte_bpe,
    filter_audit,
    mixing,
    personal_data,
    piece_counts,
    pivot_index,
    quality,
    simhash,
    token_files,
    warc,
)
from monthfold.session import new_workspace
from monthfold.sources.tables import table_path

#: Score from which a text counts as good.
GOOD = 0.3
#: Words per shingle, and bits in which fingerprints of near-duplicates differ at most.
SHINGLE, RADIUS = 3, 3
#: Good prose first; tables only as a supplement.  Siblings not named weigh 1.
MIX_WEIGHTS = {"prose": 9.0, "table": 1.0, "prose/en": 3.0}
CONTEXT_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_levels() -> dict[str, Column]:
    return {"domain": mixing.text_domain(), "language": F.col("lang"), "origin": F.col("source")}


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mixture, a row per document and epoch."""
    levels = mix_levels()
    docs = read(spark, data_dir, "documents")
    mixed = mixing.mix(docs, levels, MIX_WEIGHTS, mixing.estimated_tokens())
    return mixed.select("doc_id", "epoch", *(c.alias(n) for n, c in levels.items()), mixing.estimated_tokens().alias("tokens"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, path, decoded="text")
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return pivot_index.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    docs = read(spark, data_dir, "documents")
    return piece_counts.count_tokens(docs, vocabulary_path("piece_bpe_32k.model"), CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), SHINGLE, RADIUS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one of it that stays."""
    return block_naming.exact_duplicates(read(spark, data_dir, "documents"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to packed files; what reading these back gives."""
    encoder = functools.partial(token_files.json_encoder, vocabulary_path("byte_bpe_50k.json"))
    folder = new_workspace(spark, "tokens")
    frames = token_files.write_token_files(read(spark, data_dir, "documents"), folder, encoder, end_id=0)
    found = token_files.read_token_files(spark, frames)
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def held_out() -> Column:
    """One document in five is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_weights(spark: SparkSession, data_dir: str):
    labels = read(spark, data_dir, "labels").where(~held_out())
    return quality.train(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_documents(docs, quality_weights(spark, data_dir)).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives; the records read back from these."""
    folder = new_workspace(spark, "warc")
    index = warc.write_archives(read(spark, data_dir, "pages"), folder, date="2026-01-01T00:00:00Z")
    return warc.read_records(index, payload=False)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: how much of each plain kind, and where."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    plain = [kind.name for kind in (personal_data.EMAIL, personal_data.IP, personal_data.CARD, personal_data.PHONE)]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(written(of(*plain)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def text_filters() -> dict[str, Column]:
    """Whether the column ``text`` is short, repetitive, shouting, or has signs of tables and code."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order, and the good documents it costs."""
    filters = text_filters()
    # Judged before the joins, so that these don't move texts.
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", *(fails.alias(f) for f, fails in filters.items()))
    docs = filter_audit.copies_of_smaller(docs, "doc_id", "text", "E").drop("text")
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    lost = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    fails = {f: F.col(f) for f in (*filters, "E")}
    return filter_audit.audit_filters(docs.join(labels, "doc_id", "left"), fails, F.col("lang"), lost)
