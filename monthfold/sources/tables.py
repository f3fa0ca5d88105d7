"""Reading the input tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthfold import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, struct: StructType) -> DataFrame:
    """Read parquet with a declared schema; an absent path reads as no rows."""
    try:
        return spark.read.schema(struct).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], struct)
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the engine's input tables under ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), schema.TABLES[name])


def stream_source(spark: SparkSession, path: str, struct: StructType):
    """A file stream over a landing folder, or over a single landed file."""
    reader = spark.readStream.schema(struct)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
