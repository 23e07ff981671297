"""Table readers with fixed schemas.

Every job reads its inputs through these functions so the column names and
types are fixed in one place. Rating files are always read with the fixed
four-column schema; a missing file fails the job rather than yielding a
partial table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("timestamp", T.LongType()),
])

RATING_SPLITS = ("train", "valid", "test")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """One rating file (``train``, ``valid`` or ``test``) with the fixed schema.

    Columns are selected and cast by name, so extra columns in the file are
    ignored and a missing column or file raises an error.
    """
    if split not in RATING_SPLITS:
        raise ValueError(f"unknown rating split {split!r}")
    raw = read_table(spark, data_dir, f"ratings_{split}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RATINGS_SCHEMA.fields])


def read_meta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metadata file as (line_no, line); ascending line_no is file order."""
    return read_table(spark, data_dir, "meta_lines").select(
        F.col("line_no").cast("bigint"), F.col("line").cast("string"))


def read_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_lines")
