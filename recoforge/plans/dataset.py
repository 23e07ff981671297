"""Dataset build: rating files -> sampled, k-cored interactions, holdout and catalogue.

Also the rating-profile jobs that run on the raw rating files (rejects, EDA,
histograms, popularity cut, splits) and the bias terms of the built matrix.

Run the whole build as its own entry point::

    python -m recoforge.plans.dataset --data DIR --out DIR
"""

from __future__ import annotations

import argparse
import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoforge.operators import interactions as ops
from recoforge.operators.ranking import global_row_number, materialize, top_k_per_group
from recoforge.plans.catalog import load_catalog, meta_dedup_first
from recoforge.functions import catalog_columns as cc
from recoforge.session import scratch_path
from recoforge.sources.tables import RATING_SPLITS, read_ratings, read_table

log = logging.getLogger(__name__)

# Build parameters.
USER_SAMPLE_RATE = 0.18
MIN_USER = 5
MIN_ITEM = 5
MAX_PASSES = 20

# ---------------------------------------------------------------- reading


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three rating files with the fixed schema, tagged by split."""
    parts = [read_ratings(spark, data_dir, s).withColumn("split", F.lit(s)) for s in RATING_SPLITS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_null_keys(read_ratings(spark, data_dir, "train"))


REJECT_ORDER = ("null_user", "null_item", "null_rating", "rating_out_of_range", "exact_copy")


def ratings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of training rows per first failing check, every reason listed."""
    r = read_ratings(spark, data_dir, "train")
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("parent_asin").isNull(), "null_item")
              .when(F.col("rating").isNull(), "null_rating")
              .when(~F.col("rating").between(1, 5), "rating_out_of_range"))
    tagged = r.withColumn("reason", reason)
    failed = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("count"))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    # copies = rows - distinct rows: count each identical group once, partially aggregated.
    copies = (good.groupBy(*ops.RATING_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
              .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("count"))
              .select(F.lit("exact_copy").alias("reason"), "count"))
    counts = failed.unionByName(copies)
    reasons = r.sparkSession.createDataFrame([(x, i) for i, x in enumerate(REJECT_ORDER)], "reason string, o int")
    return (reasons.join(counts, "reason", "left")
            .select("reason", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating value (null included) its row count, plus whole-table figures."""
    r = read_ratings(spark, data_dir, "train")
    per_value = r.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_rows"))
    whole = r.agg(F.count(F.lit(1)).alias("rows"),
                  F.countDistinct("user_id").alias("users"),
                  F.countDistinct("parent_asin").alias("items"),
                  F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
    return per_value.join(F.broadcast(whole), how="cross").select(
        "rating", "rating_rows", "rows", "users", "items", "min_rating", "max_rating")


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed rating per (user, product) cell with the number of rows summed."""
    return ops.cells(ops.drop_null_keys(read_ratings(spark, data_dir, "train")))


# ---------------------------------------------------------------- build


def _keyed_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_null_keys(read_ratings(spark, data_dir, "train"), with_rating=False)


def sample_users(spark: SparkSession, data_dir: str, rate: float = USER_SAMPLE_RATE) -> DataFrame:
    return ops.sample_users(read_ratings(spark, data_dir, "train"), rate)


def kcore(spark: SparkSession, data_dir: str, min_user: int = MIN_USER, min_item: int = MIN_ITEM,
          max_passes: int = MAX_PASSES) -> DataFrame:
    return ops.kcore(_keyed_train(spark, data_dir), min_user, min_item, max_passes)


def _core_with_metadata(spark: SparkSession, data_dir: str, rows: DataFrame, min_user: int,
                        min_item: int, max_passes: int) -> DataFrame:
    core = ops.kcore(rows, min_user, min_item, max_passes)
    described = meta_dedup_first(spark, data_dir).select("parent_asin")
    return ops.kcore(core.join(described, "parent_asin", "left_semi").select(*ops.RATING_COLUMNS),
                     min_user, min_item, max_passes)


def kcore_after_metadata(spark: SparkSession, data_dir: str, min_user: int = MIN_USER,
                         min_item: int = MIN_ITEM, max_passes: int = MAX_PASSES) -> DataFrame:
    """K-core, drop products without a usable metadata line, k-core again."""
    return _core_with_metadata(spark, data_dir, _keyed_train(spark, data_dir), min_user, min_item, max_passes)


def build_interactions(spark: SparkSession, data_dir: str, rate: float = USER_SAMPLE_RATE,
                       min_user: int = MIN_USER, min_item: int = MIN_ITEM,
                       max_passes: int = MAX_PASSES) -> DataFrame:
    """Sample users, k-core, keep described products, k-core again; rows unchanged."""
    sampled = ops.sample_users(_keyed_train(spark, data_dir), rate)
    return _core_with_metadata(spark, data_dir, sampled, min_user, min_item, max_passes)


def _holdout_from(spark: SparkSession, data_dir: str, built: DataFrame) -> DataFrame:
    users = built.select("user_id").distinct()
    items = built.select("parent_asin").distinct()
    parts = [read_ratings(spark, data_dir, s).withColumn("split", F.lit(s)) for s in ("valid", "test")]
    held = parts[0].unionByName(parts[1])
    return held.join(users, "user_id", "left_semi").join(items, "parent_asin", "left_semi").select(
        *ops.RATING_COLUMNS, "split")


def build_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and test rows whose user and product both survive the build."""
    return _holdout_from(spark, data_dir, build_interactions(spark, data_dir))


def _catalog_from(spark: SparkSession, data_dir: str, built: DataFrame) -> DataFrame:
    items = built.select("parent_asin").distinct().withColumnRenamed("parent_asin", "id")
    return load_catalog(spark, data_dir).join(items, "id", "left_semi")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records of exactly the products left in the built interactions."""
    return _catalog_from(spark, data_dir, build_interactions(spark, data_dir))


def served_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built catalogue without its training text."""
    return build_catalog(spark, data_dir).drop("text")


def _summary_from(built: DataFrame, holdout: DataFrame) -> DataFrame:
    inter = built.agg(
        F.countDistinct("user_id").alias("users"), F.countDistinct("parent_asin").alias("items"),
        F.count(F.lit(1)).alias("interactions"), F.avg("rating").alias("mean_rating"))
    held = holdout.agg(F.count(F.lit(1)).alias("holdout_rows"),
                       F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    return inter.join(held, how="cross").select(
        "users", "items", "interactions",
        (F.col("interactions") / (F.col("users").cast("double") * F.col("items"))).alias("density"),
        "mean_rating", "holdout_rows", "test_rows")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    built = build_interactions(spark, data_dir)
    return _summary_from(built, _holdout_from(spark, data_dir, built))


def write_dataset(spark: SparkSession, data_dir: str, out_dir: str, rate: float = USER_SAMPLE_RATE,
                  min_user: int = MIN_USER, min_item: int = MIN_ITEM, max_passes: int = MAX_PASSES) -> dict:
    """Run the whole build and write interactions, holdout, catalogues and a summary.

    interactions are written range-partitioned and sorted by (user_id,
    timestamp); catalogues ordered by id. Returns the summary as a dict.
    """
    built = build_interactions(spark, data_dir, rate, min_user, min_item, max_passes)
    built = built.checkpoint(eager=True)
    (built.repartitionByRange("user_id").sortWithinPartitions("user_id", "timestamp")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "interactions.parquet")))
    holdout = _holdout_from(spark, data_dir, built)
    holdout.write.mode("overwrite").parquet(os.path.join(out_dir, "holdout.parquet"))
    catalog = _catalog_from(spark, data_dir, built)
    catalog.orderBy("id").write.mode("overwrite").json(os.path.join(out_dir, "catalog.jsonl"))
    catalog.drop("text").orderBy("id").write.mode("overwrite").json(os.path.join(out_dir, "served_catalog.jsonl"))
    summary = _summary_from(built, holdout).collect()[0].asDict()
    log.info("dataset summary: %s", summary)
    return summary


def build_rating_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reduce raw reviews to their 5-core, hold out each user's last two ratings, and write three rating files.

    The newest row of a user is 'test', the one before 'valid'; ties go by
    product and rating, both descending. Returns the rows as written, with
    their split. An empty core is an error.
    """
    out_dir = out_dir or scratch_path(spark, "rating-files")
    reviews = ops.drop_null_keys(read_table(spark, data_dir, "reviews").select("review_no", *ops.RATING_COLUMNS))
    core = ops.kcore(reviews, 5, 5, max_passes=1_000_000)
    newest = top_k_per_group(core, ["user_id"], [F.col(c).desc() for c in ("timestamp", "parent_asin", "rating", "review_no")], 2)
    held = newest.select("review_no", F.when(F.col("rank") == 1, "test").otherwise("valid").alias("split"))
    rows = materialize(core.join(held, "review_no", "left").select(*ops.RATING_COLUMNS, F.coalesce("split", F.lit("train")).alias("split")))
    if rows.isEmpty():
        raise ops.EmptyCoreError("no review is in the 5-core")
    for split in RATING_SPLITS:
        rows.where(F.col("split") == split).drop("split").write.parquet(os.path.join(out_dir, f"ratings_{split}.parquet"))
    files = [read_ratings(spark, out_dir, split).withColumn("split", F.lit(split)) for split in RATING_SPLITS]
    return files[0].union(files[1]).union(files[2])


# ---------------------------------------------------------------- profiles and splits


def single_pass_filter(spark: SparkSession, data_dir: str, min_user: int = 5, min_item: int = 5) -> DataFrame:
    rows = ops.drop_null_keys(read_ratings(spark, data_dir, "train"))
    kept = ops.single_pass_filter(rows, min_user, min_item)
    return kept.select("user_id", "parent_asin", F.col("rating").cast("int").alias("rating"), "timestamp")


def leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [ops.drop_null_keys(read_ratings(spark, data_dir, s), with_rating=False) for s in RATING_SPLITS]
    history = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return ops.leave_last_out(history)


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split that keeps each rating value's share in both parts.

    Quotas per rating value are floor(share * n) plus one for the values with
    the largest remainders, so the test total is ceil(share * N). Rows are
    ranked within their rating value by a seeded hash with a distributed
    global sort, so no rating value is gathered into one task.
    """
    rows = ops.drop_null_keys(read_ratings(spark, data_dir, "train"))
    keyed = rows.withColumn("_k", ops.row_key(seed, ops.RATING_COLUMNS))
    ranked = global_row_number(keyed, [F.col("rating").asc(), F.col("_k").asc(),
                                       F.col("user_id").asc(), F.col("parent_asin").asc(),
                                       F.col("timestamp").asc()], "_g")
    share = F.lit(str(test_share)).cast("decimal(20,10)")
    per = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    exact = F.col("n").cast("decimal(38,10)") * share
    per = per.select("rating", "n", F.floor(exact).cast("bigint").alias("base"),
                     (exact - F.floor(exact)).alias("frac"))
    # One row per distinct rating value: a small table.
    w_all = Window.partitionBy()
    total = F.ceil(F.sum(F.col("n").cast("decimal(38,10)") * share).over(w_all))
    extra = total - F.sum("base").over(w_all)
    order = Window.orderBy(F.col("frac").desc(), F.col("rating").asc())
    start = F.coalesce(F.sum("n").over(Window.orderBy("rating").rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    quotas = per.select("rating", start.alias("start"),
                        (F.col("base") + F.when((F.col("frac") > 0) & (F.row_number().over(order) <= extra), 1)
                         .otherwise(0)).alias("quota"))
    out = ranked.join(F.broadcast(quotas), "rating")
    split = F.when(F.col("_g") - F.col("start") <= F.col("quota"), "test").otherwise("train")
    return out.select(*ops.RATING_COLUMNS, split.alias("split"))


HIST_BINS = 20


def distribution_hist(spark: SparkSession, data_dir: str, bins: int = HIST_BINS) -> DataFrame:
    """Twenty equal-width bins of ratings, user activity and product popularity."""
    rows = ops.drop_null_keys(read_ratings(spark, data_dir, "train"))
    values = (rows.select(F.lit("rating").alias("measure"), F.col("rating").cast("double").alias("x"))
              .unionByName(rows.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("x"))
                           .select(F.lit("user_activity").alias("measure"), "x"))
              .unionByName(rows.groupBy("parent_asin").agg(F.count(F.lit(1)).cast("double").alias("x"))
                           .select(F.lit("item_popularity").alias("measure"), "x")))
    ranges = values.groupBy("measure").agg(F.min("x").alias("lo_all"), F.max("x").alias("hi_all"))
    w = (F.col("hi_all") - F.col("lo_all")) / bins
    b = F.when(F.col("hi_all") == F.col("lo_all"), 1).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("x") - F.col("lo_all")) * bins / (F.col("hi_all") - F.col("lo_all"))) + 1).cast("int")))
    counted = (values.join(F.broadcast(ranges), "measure").select("measure", b.alias("bin"))
               .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.join(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), how="cross")
    sparsity = rows.agg((1 - F.count(F.lit(1)) / (F.countDistinct("user_id").cast("double")
                                                    * F.countDistinct("parent_asin"))).alias("sparsity"))
    return (grid.join(counted, ["measure", "bin"], "left").join(F.broadcast(sparsity), how="cross")
            .select("measure", "bin",
                    (F.col("lo_all") + (F.col("bin") - 1) * w).alias("lo"),
                    (F.col("lo_all") + F.col("bin") * w).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "sparsity"))


POPULAR_QUANTILE = 0.8


def _product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_ratings(spark, data_dir, "train").where(F.col("parent_asin").isNotNull())
    return r.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("cnt"))


def popularity_threshold(spark: SparkSession, data_dir: str, q: float = POPULAR_QUANTILE) -> DataFrame:
    """Exact 0.8 quantile (linear interpolation) of rows per product.

    ``percentile`` keeps one counter per distinct count value, which is
    bounded by the largest product's row count, not by the number of rows.
    """
    counts = _product_counts(spark, data_dir)
    thr = counts.agg(F.count(F.lit(1)).alias("products"), F.percentile("cnt", q).alias("threshold"))
    popular = counts.join(F.broadcast(thr), how="cross").agg(
        F.count(F.when(F.col("cnt") >= F.col("threshold"), 1)).alias("popular"))
    return thr.join(popular, how="cross").select("products", "threshold", F.col("popular").cast("bigint"))


def approx_popularity_threshold(spark: SparkSession, data_dir: str, q: float = POPULAR_QUANTILE,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate cut from a quantile sketch (rank error about 1 / accuracy)."""
    counts = _product_counts(spark, data_dir)
    return counts.agg(F.count(F.lit(1)).alias("products"),
                      F.percentile_approx("cnt", q, accuracy).cast("double").alias("threshold"))


def approx_dataset_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct counts of users, products and pairs."""
    r = read_ratings(spark, data_dir, "train").where(
        F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull())
    return r.agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("user_id", rsd).alias("users"),
                 F.approx_count_distinct("parent_asin", rsd).alias("items"),
                 F.approx_count_distinct(F.struct("user_id", "parent_asin"), rsd).alias("pairs"))


COLD_START_MIN_COUNT = 3


def popular_list(rows: DataFrame, n: int = 10, min_count: int = COLD_START_MIN_COUNT) -> DataFrame:
    """Best-rated products with at least ``min_count`` rows: rank, parent_asin, avg_rating, count."""
    per = rows.groupBy("parent_asin").agg(F.avg("rating").alias("m"), F.count(F.lit(1)).alias("count"))
    # Round half to even on the binary value, as NumPy rounds: scale, round, unscale.
    per = per.where(F.col("count") >= min_count).select(
        "parent_asin", (F.bround(F.col("m") * 100, 0) / 100).alias("avg_rating"), "count")
    order = [F.col("avg_rating").desc(), F.col("count").desc(), F.col("parent_asin").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int").alias("rank"),
                      "parent_asin", "avg_rating", "count")


def cold_start_popular(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Fallback list for users the model does not know."""
    return popular_list(ops.drop_null_keys(read_ratings(spark, data_dir, "train")), n)


def mean_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undamped biases: each user's and product's mean rating minus the global mean."""
    rows = ops.drop_null_keys(read_ratings(spark, data_dir, "train")).where(F.col("rating") > 0)
    mu = rows.agg(F.avg("rating").alias("mu"))
    users = rows.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
    items = rows.groupBy(F.col("parent_asin").alias("id")).agg(F.count(F.lit(1)).alias("n"),
                                                               F.avg("rating").alias("m"))
    both = users.withColumn("kind", F.lit("user")).unionByName(items.withColumn("kind", F.lit("item")))
    return both.join(F.broadcast(mu), how="cross").select(
        "kind", "id", "n", (F.col("m") - F.col("mu")).alias("bias"))


# ---------------------------------------------------------------- bias terms of the built matrix


def train_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the built interactions (non-null ratings), ratings summed."""
    built = build_interactions(spark, data_dir)
    return ops.cells(built.where(F.col("rating").isNotNull()))


def bias_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.global_mean(train_cells(spark, data_dir))


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_biases(train_cells(spark, data_dir))


def item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_biases(train_cells(spark, data_dir))


def rating_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.residuals(train_cells(spark, data_dir))


def interactions_with_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of described products with the product's cleaned fields."""
    rows = read_ratings(spark, data_dir, "train").where(F.col("parent_asin").isNotNull())
    c = load_catalog(spark, data_dir).select(
        F.col("id").alias("parent_asin"), "title", "price", "store",
        cc.browse_bucket(F.col("categories"), F.col("main_category")).alias("bucket"))
    return rows.join(c, "parent_asin").select(*ops.RATING_COLUMNS, "title", "price", "store", "bucket")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build interactions, holdout and catalogue.")
    parser.add_argument("--data", required=True, help="folder with the ratings_* and meta_lines tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--rate", type=float, default=USER_SAMPLE_RATE)
    parser.add_argument("--min-user", type=int, default=MIN_USER)
    parser.add_argument("--min-item", type=int, default=MIN_ITEM)
    parser.add_argument("--max-passes", type=int, default=MAX_PASSES)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    from recoforge.session import get_session
    spark = get_session()
    summary = write_dataset(spark, args.data, args.out, args.rate, args.min_user, args.min_item, args.max_passes)
    print(json.dumps(summary))


if __name__ == "__main__":
    main()
