"""Jobs on the times of ratings: what a shop knew at a moment, trends, and reviewers who act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.operators.ranking import global_row_number
from recoforge.operators.timeline import close_pairs, moving_sums, state_before
from recoforge.sources.tables import RATING_SPLITS, read_ratings

DAY_MS = 24 * 60 * 60 * 1000


def ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out rating with its product's number of ratings and mean rating just before it.

    All three rating files make up the past. Ratings of the same millisecond
    do not count.
    """
    files = [read_ratings(spark, data_dir, split).withColumn("split", F.lit(split)) for split in RATING_SPLITS]
    events = files[0].unionByName(files[1]).unionByName(files[2]).where("parent_asin is not null and rating is not null")
    held_out = files[1].unionByName(files[2])
    found = state_before(held_out, events.select("parent_asin", "timestamp", F.col("rating").cast("double")), "parent_asin", "timestamp", "rating")
    return found.select("user_id", "split", "parent_asin", "rating", "timestamp", F.col("n_before").alias("ratings_before"),
                        (F.col("sum_before") / F.nullif("n_before", F.lit(0))).alias("mean_before"))


def rating_trend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each product's mean rating of the last 30 days on every day with a rating, and its change against the 30 days before."""
    rows = read_ratings(spark, data_dir, "train").where("parent_asin is not null and rating is not null")
    day = F.floor(F.col("timestamp") / DAY_MS).cast("int")
    daily = (rows.groupBy("parent_asin", day.alias("at")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total")))
    found = moving_sums(daily, "parent_asin", "at", ["n", "total"], days)
    mean = F.col("total_now") / F.col("n_now")
    return found.select("parent_asin", F.date_from_unix_date("at").alias("day"), F.col("n_now").alias("ratings_30d"), mean.alias("mean_30d"),
                        (mean - F.col("total_earlier") / F.nullif("n_earlier", F.lit(0))).alias("change"))


def review_rings(spark: SparkSession, data_dir: str, days: int = 7, least: int = 3) -> DataFrame:
    """Pairs of users who rated at least three of the same products within seven days of each other."""
    rows = read_ratings(spark, data_dir, "train").where("user_id is not null and parent_asin is not null and rating is not null")
    # users with fewer products are in no such pair
    busy = rows.groupBy("user_id").agg(F.count_distinct("parent_asin").alias("n")).where(F.col("n") >= least)
    rows = rows.join(busy, "user_id", "left_semi").select("user_id", "parent_asin", "timestamp")
    # pairs are many more than rows, so they hold numbers in the order of the names
    users, products = (global_row_number(rows.select(c).distinct(), [F.col(c).asc()], f"{c}_no") for c in ("user_id", "parent_asin"))
    numbered = rows.join(users, "user_id").join(products, "parent_asin").select("user_id_no", "parent_asin_no", "timestamp")
    met = close_pairs(numbered, "user_id_no", "parent_asin_no", "timestamp", days * DAY_MS)
    pairs = (met.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("products"), F.collect_list("parent_asin_no").alias("nos"))
             .where(F.col("products") >= least))
    name = lambda side: users.select(F.col("user_id_no").alias(side), F.col("user_id").alias(f"{side}_name"))
    named = (pairs.select("user_a", "user_b", "products", F.explode("nos").alias("parent_asin_no")).join(products, "parent_asin_no")
             .groupBy("user_a", "user_b", "products").agg(F.array_sort(F.collect_list("parent_asin")).alias("parent_asins")))
    return named.join(name("user_a"), "user_a").join(name("user_b"), "user_b").select(
        F.col("user_a_name").alias("user_a"), F.col("user_b_name").alias("user_b"), "products", "parent_asins")
