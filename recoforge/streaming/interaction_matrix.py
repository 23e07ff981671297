"""Summed user x product rating matrix kept current from a stream of rating rows.

A streaming aggregation holds (sum, count) per cell in the state store; each
micro-batch emits the updated cells, which are upserted into a keyed table.
Restarts resume from the checkpoint, so every input row is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.session import scratch_path
from recoforge.sources.tables import RATINGS_SCHEMA, table_path
from recoforge.streaming.keyed_log import file_stream, KeyedLog, paths, run_available

KEYS = ["user_id", "parent_asin"]


def matrix_updates(ratings: DataFrame) -> DataFrame:
    """Streaming cells: rows without user, product or rating are ignored."""
    rows = ratings.where(F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull()
                         & F.col("rating").isNotNull())
    return rows.groupBy(*KEYS).agg(F.sum(F.col("rating").cast("double")).alias("rating"),
                                   F.count(F.lit(1)).alias("n"))


def run(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process all available rating files under ``source``; returns the current matrix."""
    log = KeyedLog(table, KEYS)
    writer = matrix_updates(file_stream(spark, RATINGS_SCHEMA, source, max_files)).writeStream.outputMode("update").foreachBatch(log.writer())
    run_available(writer, checkpoint)
    return log.latest(spark, ["rating", "n"])


def stream_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training ratings streamed into a fresh matrix table under the checkpoint folder."""
    table, checkpoint = paths(scratch_path(spark, "stream-interaction-matrix"))
    return run(spark, table_path(data_dir, "ratings_train"), table, checkpoint)
