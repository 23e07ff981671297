"""Cleaned catalogue maintained from a stream of raw metadata lines.

Each micro-batch parses its lines once: unusable lines go to a reject table
with their reason, usable ones are merged into the candidate table keyed by
product. The smallest line_no per product wins regardless of arrival order,
so a record is replaced when an earlier-numbered line arrives late. Both
tables are written per batch id, so replays after a restart do not duplicate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.operators.catalog import CATALOG_COLUMNS, clean_records
from recoforge.session import scratch_path
from recoforge.sources import metadata as meta
from recoforge.sources.tables import table_path
from recoforge.streaming.keyed_log import file_stream, run_available

META_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


def _batch_writer(candidates: str, rejects: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = meta.parse_lines(batch).withColumn("batch_id", F.lit(int(batch_id)))
        parsed.persist()
        try:
            (meta.rejected_lines(parsed).withColumn("batch_id", F.lit(int(batch_id)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(rejects))
            best = (parsed.where(F.col("reason").isNull()).groupBy("parent_asin", "batch_id")
                    .agg(F.min(F.struct("line_no", "line")).alias("w"))
                    .select("parent_asin", F.col("w.line_no").alias("line_no"), F.col("w.line").alias("line"),
                            "batch_id"))
            (best.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(candidates))
        finally:
            parsed.unpersist()
    return write


def current_catalog(spark: SparkSession, candidates: str) -> DataFrame:
    """Cleaned records of the smallest-numbered usable line per product, with its line_no."""
    log = spark.read.parquet(candidates)
    winners = log.groupBy("parent_asin").agg(F.min(F.struct("line_no", "line")).alias("w")).select(
        "parent_asin", F.col("w.line_no").alias("line_no"), F.col("w.line").alias("line"))
    parsed = winners.select("parent_asin", "line_no", meta.parse_line(winners).alias("rec"))
    return clean_records(parsed).select("id", "line_no", *[c for c in CATALOG_COLUMNS if c != "id"])


def current_rejects(spark: SparkSession, candidates: str, rejects: str) -> DataFrame:
    """Every line that is not a product's current one, with the reason; later batches can make a line a duplicate."""
    log = spark.read.parquet(candidates).select("line_no", "parent_asin")
    current = log.groupBy("parent_asin").agg(F.min("line_no").alias("line_no"))
    beaten = log.join(current, ["parent_asin", "line_no"], "left_anti").select("line_no", "parent_asin", F.lit("duplicate").alias("reason"))
    return spark.read.parquet(rejects).select("line_no", "parent_asin", "reason").union(beaten)


def run(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    candidates = os.path.join(root, "candidates")
    rejects = os.path.join(root, "rejects")
    writer = file_stream(spark, META_SCHEMA, source, max_files).writeStream.foreachBatch(_batch_writer(candidates, rejects))
    run_available(writer, os.path.join(root, "checkpoint"))
    return current_catalog(spark, candidates)


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return run(spark, table_path(data_dir, "meta_lines"), scratch_path(spark, "stream-catalog"))
