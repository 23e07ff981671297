"""Running daily review activity per product from a stream of rating rows.

No watermark: a row for an old day still counts whenever it arrives. State is
kept per (product, day, reviewer) so distinct reviewers stay exact; the daily
figures are a grouping of the keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.session import scratch_path
from recoforge.sources.tables import RATINGS_SCHEMA, table_path
from recoforge.streaming.keyed_log import file_stream, KeyedLog, paths, run_available

KEYS = ["parent_asin", "day", "user_id"]
MS_PER_DAY = 86_400_000


def day_of(ts_ms) -> F.Column:
    """UTC calendar date of an epoch-millisecond timestamp."""
    return F.date_from_unix_date(F.floor(ts_ms / MS_PER_DAY).cast("int"))


def reviewer_days(ratings: DataFrame) -> DataFrame:
    rows = ratings.where(F.col("parent_asin").isNotNull() & F.col("rating").isNotNull())
    return rows.groupBy("parent_asin", day_of(F.col("timestamp")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(F.col("rating").cast("double")).alias("rating_sum"))


def daily_from(table: DataFrame) -> DataFrame:
    return table.groupBy("parent_asin", "day").agg(
        F.sum("reviews").cast("bigint").alias("reviews"), F.count("user_id").alias("users"),
        (F.sum("rating_sum") / F.sum("reviews")).alias("mean_rating"))


def run(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    log = KeyedLog(table, KEYS)
    writer = reviewer_days(file_stream(spark, RATINGS_SCHEMA, source, max_files)).writeStream.outputMode("update").foreachBatch(log.writer())
    run_available(writer, checkpoint)
    return daily_from(log.latest(spark, ["reviews", "rating_sum"]))


def stream_daily_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = paths(scratch_path(spark, "stream-daily-reviews"))
    return run(spark, table_path(data_dir, "ratings_train"), table, checkpoint)
