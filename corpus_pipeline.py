"""From raw documents to a tokenised training mixture.

Each stage takes ``(spark, docs, data_dir)`` and returns the rows it keeps;
``run`` writes every stage's result to the shared folder and reads it again,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.llm import block_naming, byte_bpe, mixing, quality, queries, simhash
from monthfold.session import new_workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score_documents(docs, queries.quality_weights(spark, data_dir), score="_quality")
    return scored.where(F.col("_quality") >= queries.GOOD).drop("_quality")


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a whole number ``_row``, different for every row and the same at each reading.

    It is made of a row's file and its place there, so ``docs`` are rows of
    parquet files, each at most once; rows from elsewhere are written first.
    """
    spark = docs.sparkSession
    try:
        docs.select("_metadata.row_index").schema
    except AnalysisException:
        folder = new_workspace(spark, "rows")
        docs.write.parquet(folder)
        docs = spark.read.parquet(folder)
    paths = sorted(row.file_path for row in docs.select("_metadata.file_path").distinct().collect())
    files = spark.createDataFrame(list(zip(paths, range(len(paths)))), "_path string, _file long")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_place"))
    number = F.shiftleft("_file", 40) + F.col("_place")
    return placed.join(F.broadcast(files), "_path").select(*docs.columns, number.alias("_row"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of equal texts: that with the largest id."""
    rows = number_rows(docs)
    keyed = rows.select(F.struct("doc_id", "_row").alias("key"), "text")
    kept = block_naming.exact_duplicates(keyed, "key").where("kept").select("key._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of near-duplicates: that with the smallest id; NULL comes last."""
    rows = number_rows(docs)
    found = simhash.near_duplicates(rows, queries.SHINGLE, queries.RADIUS, key="_row")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = found.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mixture; a document of several epochs comes as often."""
    tokens = mixing.estimated_tokens()
    return mixing.mix(docs, queries.mix_levels(), queries.MIX_WEIGHTS, tokens).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    path = queries.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, path).drop("text")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = new_workspace(spark, "pipeline")
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
