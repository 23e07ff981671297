"""Jobs over a stored model bundle: scores, recommendations, predictions, shoppers.

All jobs read the training ratings, the stored model tables
(model_users, model_items, item_neighbours, model_info) and, where product
fields are shown, the metadata lines.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoforge.operators import als
from recoforge.operators import scoring as sc
from recoforge.operators.catalog import buckets, category_index
from recoforge.operators.ranking import materialize, top_k_per_group
from recoforge.plans.catalog import load_catalog, meta_dedup_first
from recoforge.sources.model import integrity_checks, read_model, read_valid_model
from recoforge.session import scratch_path
from recoforge.sources.tables import read_ratings, read_table

TOP_N = 10
HISTORY_N = 6


class ModelContext:
    """Lazily built inputs shared by the model jobs of one call."""

    def __init__(self, spark: SparkSession, data_dir: str, serving: bool = False):
        """``serving`` refuses a model that fails a check."""
        self.spark = spark
        self.data_dir = data_dir
        self.model = (read_valid_model if serving else read_model)(spark, data_dir)

    @cached_property
    def scalars(self) -> dict:
        return self.model.scalars()

    @property
    def mu(self) -> float:
        return float(self.scalars["global_mean"])

    @property
    def alpha(self) -> float:
        return float(self.scalars["alpha"])

    @cached_property
    def train(self) -> DataFrame:
        return read_ratings(self.spark, self.data_dir, "train")

    @cached_property
    def history(self) -> DataFrame:
        return materialize(sc.model_history(self.train, self.model))

    @cached_property
    def links(self) -> DataFrame:
        return sc.linked_items(self.model)

    @cached_property
    def popularity(self) -> DataFrame:
        return sc.popularity_of_items(self.history, self.model)

    def item_side(self, train_rows: DataFrame | None = None, users: DataFrame | None = None) -> sc.ItemSide:
        return sc.item_side(self.model, self.links, self.popularity, train_rows, None if users is None else users.count())

    def features(self, users: DataFrame | None = None) -> DataFrame:
        return sc.user_features(self.model, self.history, self.links, self.mu, users)

    def truth(self, split: str) -> DataFrame:
        """(user_id, parent_asin) held-out products of model users that are model items."""
        held = read_ratings(self.spark, self.data_dir, split)
        return (held.where(F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull())
                .join(self.model.users.select("user_id"), "user_id", "left_semi")
                .join(self.model.items.select("parent_asin"), "parent_asin", "left_semi")
                .select("user_id", "parent_asin").distinct())


def _alpha(ctx: ModelContext, alpha: float | None) -> float:
    a = ctx.alpha if alpha is None else float(alpha)
    if not 0.0 <= a <= 1.0:
        raise ValueError("alpha must be within 0..1")
    return a


# ---------------------------------------------------------------- content and popularity


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model users with a positive summed rating, per model item (0 when none)."""
    return ModelContext(spark, data_dir).popularity


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity-weighted average rating per (model user, model item) with a neighbour hit."""
    ctx = ModelContext(spark, data_dir)
    links = sc.linked_items(replace(ctx.model, items=ctx.model.items.select("parent_asin").distinct()))
    return sc.content_scores(sc.rated_items(ctx.history, links), links, ctx.mu)


def score_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user mean and population std of both halves over the whole catalogue."""
    ctx = ModelContext(spark, data_dir)
    return sc.standardization(ctx.features(), ctx.item_side(), ctx.mu)


def _pair_signals(ctx: ModelContext, pairs: DataFrame) -> DataFrame:
    """preference, unclipped rating score and content for (user_id, parent_asin) pairs of
    model users and model items; content is computed only for the requested pairs."""
    u = ctx.model.users.select("user_id", F.col("als_factors").alias("u_als"),
                               F.col("factors").alias("u_fac"), F.col("bias").alias("b_u"))
    i = ctx.model.items.select("parent_asin", F.col("als_factors").alias("i_als"),
                               F.col("factors").alias("i_fac"), F.col("bias").alias("b_i"))
    known = pairs.join(u, "user_id").join(i, "parent_asin")
    keys = known.select("user_id", "parent_asin").distinct()
    nb = ctx.model.neighbours.select(F.col("parent_asin").alias("rated"),
                                     F.col("neighbour_asin").alias("parent_asin"),
                                     F.col("sim").cast("double").alias("sim"))
    h = ctx.history.select("user_id", F.col("parent_asin").alias("rated"), "value")
    hits = (keys.join(nb, "parent_asin").join(h, ["user_id", "rated"])
            .groupBy("user_id", "parent_asin").agg(F.sum(F.col("value") * F.col("sim")).alias("num"),
                                                   F.sum("sim").alias("den")))
    mu = F.lit(ctx.mu)
    content = F.when(F.col("den") > sc.CONTENT_DEN_FLOOR, F.col("num") / F.col("den")).otherwise(mu)
    return (known.join(hits, ["user_id", "parent_asin"], "left")
            .withColumn("preference", sc.dot("u_als", "i_als"))
            .withColumn("rating_score", mu + F.col("b_u") + F.col("b_i") + sc.dot("u_fac", "i_fac"))
            .withColumn("content", content))


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model signal for each held-out (user, product) pair the model knows."""
    ctx = ModelContext(spark, data_dir)
    parts = [read_ratings(spark, data_dir, s).withColumn("split", F.lit(s)) for s in ("valid", "test")]
    pairs = parts[0].unionByName(parts[1]).select("user_id", "parent_asin", "split",
                                                  F.col("rating").alias("actual"))
    return _pair_signals(ctx, pairs).select("user_id", "split", "parent_asin", "actual", "preference",
                                            "rating_score", "content")


def _predictions(ctx: ModelContext, split: str, alpha: float) -> DataFrame:
    pairs = read_ratings(ctx.spark, ctx.data_dir, split).select(
        "user_id", "parent_asin", F.col("rating").alias("actual"))
    s = _pair_signals(ctx, pairs)
    pred = (F.lit(alpha) * sc.clip_rating(F.col("rating_score"))
            + F.lit(1.0 - alpha) * sc.clip_rating(F.col("content")))
    return s.select("user_id", "parent_asin", "actual", pred.alias("prediction"),
                    (pred - F.col("actual")).alias("error"))


def predict_rating(spark: SparkSession, data_dir: str, alpha: float | None = None) -> DataFrame:
    """Blended clipped prediction for each test pair the model knows."""
    ctx = ModelContext(spark, data_dir)
    return _predictions(ctx, "test", _alpha(ctx, alpha))


def _error_summary(pred: DataFrame) -> DataFrame:
    return pred.agg(F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"), F.avg(F.abs("error")).alias("mae"),
                    F.count(F.lit(1)).alias("pairs"))


def rmse_mae(spark: SparkSession, data_dir: str, alpha: float | None = None) -> DataFrame:
    ctx = ModelContext(spark, data_dir)
    return _error_summary(_predictions(ctx, "test", _alpha(ctx, alpha)))


# ---------------------------------------------------------------- recommendations


def _recommend(ctx: ModelContext, alpha: float, top_n: int, users: DataFrame | None = None,
               extra: list | None = None) -> DataFrame:
    variants = [sc.Variant("hybrid", "hybrid", alpha, top_n)] + (extra or [])
    return sc.rank_items(ctx.features(users), ctx.item_side(users=users), variants, ctx.mu)


def recommend_topn(spark: SparkSession, data_dir: str, top_n: int = TOP_N, alpha: float | None = None) -> DataFrame:
    """Top-N hybrid picks for every model user with the two weighted halves."""
    ctx = ModelContext(spark, data_dir, serving=True)
    recs = _recommend(ctx, _alpha(ctx, alpha), top_n)
    return recs.select("user_id", "rank", "parent_asin", "score", "collaborative", "content")


#: Penalty and confidence with which the stored vectors were fitted, the latter for each point of a rating.
PENALTY = 0.05
CONFIDENCE = 40.0 / 5.0


def recommend_new_users(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Top-N hybrid picks for shoppers that the stored model has never seen, without retraining.

    A shopper's preference vector is the one that training would give them with
    the product vectors as they are. Shoppers who rated no product of the model
    have no rows; popular products serve them.
    """
    ctx = ModelContext(spark, data_dir, serving=True)
    unseen = ctx.train.join(ctx.model.users.select("user_id"), "user_id", "left_anti")
    history = materialize(sc.model_history(unseen, ctx.model, model_users_only=False))
    products = ctx.model.items.where("als_factors is not null").select(
        F.col("parent_asin").alias("id"), F.col("als_factors").cast("array<double>").alias("f"))
    first = products.select(F.size("f")).first()
    vectors = als.solve_rows(history.withColumnRenamed("value", "rating"), products, "user_id", "parent_asin",
                             first[0] if first else 0, PENALTY, CONFIDENCE)
    shoppers = vectors.select(F.col("id").alias("user_id"), F.col("f").alias("als_factors"),
                              F.lit(None).cast("array<double>").alias("factors"), F.lit(0.0).alias("bias"))
    model = replace(ctx.model, users=shoppers)
    features = sc.user_features(model, history, ctx.links, ctx.mu)
    side = sc.item_side(model, ctx.links, ctx.model.items.select("parent_asin", F.lit(0).alias("popularity")))
    recs = sc.rank_items(features, side, [sc.Variant("hybrid", "hybrid", ctx.alpha, top_n)], ctx.mu)
    return recs.select("user_id", "rank", "parent_asin", "score", "collaborative", "content")


def user_history(spark: SparkSession, data_dir: str, history_n: int = HISTORY_N) -> DataFrame:
    """Each model user's highest-rated products, then most-rated overall, then by id."""
    ctx = ModelContext(spark, data_dir)
    return _history_top(ctx, history_n)


def _history_top(ctx: ModelContext, history_n: int, users: DataFrame | None = None) -> DataFrame:
    h = ctx.history
    if users is not None:
        h = h.join(users, "user_id", "left_semi")
    rn = load_catalog(ctx.spark, ctx.data_dir).select(F.col("id").alias("parent_asin"), "rating_number")
    h = h.join(rn, "parent_asin", "left").withColumn("rating_number",
                                                      F.coalesce("rating_number", F.lit(0)).cast("bigint"))
    top = top_k_per_group(h, ["user_id"], [F.col("value").desc(), F.col("rating_number").desc(),
                                           F.col("parent_asin").asc()], history_n)
    return top.select("user_id", "rank", "parent_asin", F.col("value").alias("user_rating"), "rating_number")


def recommend_products(spark: SparkSession, data_dir: str, user_id: str | None = None, top_n: int = TOP_N,
                       alpha: float | None = None, history_n: int = HISTORY_N) -> DataFrame:
    """Recommendation response for one shopper: picks, history and product fields.

    A stored model that fails a check is refused.
    """
    if not 1 <= top_n <= 100:
        raise ValueError("top_n must be within 1..100")
    if not 0 <= history_n <= 50:
        raise ValueError("history_n must be within 0..50")
    ctx = ModelContext(spark, data_dir, serving=True)
    a = _alpha(ctx, alpha)
    if user_id is None:
        user_id = ctx.model.users.agg(F.min("user_id")).collect()[0][0]
    if not ctx.model.users.where(F.col("user_id") == user_id).limit(1).collect():
        raise KeyError(f"unknown user {user_id!r}")
    me = ctx.spark.createDataFrame([(user_id,)], "user_id string")
    picks = _recommend(ctx, a, top_n, me).select(
        F.lit("pick").alias("kind"), "rank", "parent_asin", F.round("score", 4).alias("score"),
        F.round("collaborative", 4).alias("collaborative"), F.round("content", 4).alias("content"),
        F.lit(None).cast("double").alias("user_rating"))
    hist = _history_top(ctx, history_n, me).select(
        F.lit("history").alias("kind"), "rank", "parent_asin", F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("double").alias("collaborative"), F.lit(None).cast("double").alias("content"),
        "user_rating")
    rated = ctx.history.where(F.col("user_id") == user_id).agg(F.count(F.lit(1)).alias("rated"))
    c = load_catalog(spark, data_dir)
    slugs = buckets(c).select("id", "slug")
    prod = c.select("id", "title", "price", "image", "store").join(slugs, "id", "left")
    rows = picks.unionByName(hist).join(prod, F.col("parent_asin") == F.col("id"), "left")
    return rows.join(F.broadcast(rated), how="cross").select(
        "kind", "rank", "parent_asin", F.coalesce("title", "parent_asin").alias("title"), "price", "image",
        "store", "slug", "score", "collaborative", "content", "user_rating", "rated")


def explain_recommendation(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Each pick with the half that decided it, plus one row per test user the model lacks."""
    ctx = ModelContext(spark, data_dir)
    recs = _recommend(ctx, ctx.alpha, top_n).select(
        "user_id", "rank", "parent_asin", "collaborative", "content",
        F.when(F.col("collaborative") >= F.col("content"), "collaborative").otherwise("content").alias("driver"))
    cold = (read_ratings(spark, data_dir, "test").where(F.col("user_id").isNotNull())
            .select("user_id").distinct().join(ctx.model.users.select("user_id"), "user_id", "left_anti")
            .select("user_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("parent_asin"),
                    F.lit(None).cast("double").alias("collaborative"),
                    F.lit(None).cast("double").alias("content"), F.lit("cold_user").alias("driver")))
    return recs.unionByName(cold)


# ---------------------------------------------------------------- evaluation


def _metrics(picks: DataFrame, truth: DataFrame, users: DataFrame, k: int, variants: list[str] | None = None) -> DataFrame:
    """Per-user hit, recall, ndcg averaged over ``users``: one row, or one for each of the named variants.

    Without users, a named variant has a row of zeros.
    """
    group = ["variant"] if variants else []
    sizes = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("t"))
    hit_rows = picks.join(truth, ["user_id", "parent_asin"])
    per_user = hit_rows.groupBy("user_id", *group).agg(
        F.count(F.lit(1)).alias("hits"), F.sum(1.0 / F.log2(F.col("rank") + 1.0)).alias("dcg"))
    idcg = F.aggregate(F.sequence(F.lit(1), F.least(F.col("t"), F.lit(k)).cast("int")), F.lit(0.0),
                       lambda acc, r: acc + 1.0 / F.log2(r.cast("double") + 1.0))
    base = users.join(sizes, "user_id")
    if variants:
        grid = users.sparkSession.createDataFrame([(v,) for v in variants], "variant string")
        base = base.join(F.broadcast(grid), how="cross")
    per = base.join(per_user, ["user_id", *group], "left").select(
        "user_id", *group,
        F.when(F.coalesce("hits", F.lit(0)) > 0, 1.0).otherwise(0.0).alias("hit"),
        (F.coalesce("hits", F.lit(0)) / F.col("t")).alias("recall"),
        (F.coalesce("dcg", F.lit(0.0)) / idcg).alias("ndcg"))
    found = per.groupBy(*group).agg(
        F.count(F.lit(1)).alias("users_evaluated"), F.avg("hit").alias("hit_rate_at_k"),
        F.avg("recall").alias("recall_at_k"), F.avg("ndcg").alias("ndcg_at_k"))
    return grid.join(found, "variant", "left").na.fill(0) if variants else found


def _eval_users(ctx: ModelContext, truth: DataFrame) -> DataFrame:
    return truth.select("user_id").distinct()


def ranking_metrics(spark: SparkSession, data_dir: str, k: int = TOP_N, alpha: float | None = None) -> DataFrame:
    """Hit rate, recall, precision and NDCG at k of the hybrid on the last-out test items."""
    ctx = ModelContext(spark, data_dir)
    truth = ctx.truth("test")
    users = _eval_users(ctx, truth)
    picks = _recommend(ctx, _alpha(ctx, alpha), k, users)
    m = _metrics(picks, truth, users, k)
    empty = spark.createDataFrame([(0,)], "z int")
    return empty.join(m, how="left").select(
        F.coalesce("users_evaluated", F.lit(0)).cast("bigint").alias("users_evaluated"),
        F.coalesce("hit_rate_at_k", F.lit(0.0)).alias("hit_rate_at_k"),
        F.coalesce("recall_at_k", F.lit(0.0)).alias("recall_at_k"),
        F.coalesce("ndcg_at_k", F.lit(0.0)).alias("ndcg_at_k"),
        (F.coalesce("recall_at_k", F.lit(0.0)) / k).alias("precision_at_k"), F.lit(k).alias("k"))


BASELINES = (("popularity", "popularity"), ("pure_collaborative", "preference"), ("pure_content", "content"))
METHODS = ["hybrid", *(name for name, _ in BASELINES)]


def _baseline_picks(ctx: ModelContext, users: DataFrame, alpha: float, k: int) -> DataFrame:
    extra = [sc.Variant(name, kind, alpha, k) for name, kind in BASELINES]
    return _recommend(ctx, alpha, k, users, extra)


def baseline_hit_rates(spark: SparkSession, data_dir: str, k: int = TOP_N, alpha: float | None = None) -> DataFrame:
    """Hit rate at k of popularity, pure collaborative, pure content and hybrid rankings.

    Logs an error if the hybrid does not beat popularity.
    """
    ctx = ModelContext(spark, data_dir)
    truth = ctx.truth("test")
    users = _eval_users(ctx, truth)
    picks = _baseline_picks(ctx, users, _alpha(ctx, alpha), k)
    rates = _metrics(picks, truth, users, k, METHODS).select("variant", "users_evaluated", "hit_rate_at_k").collect()
    by = {r["variant"]: r["hit_rate_at_k"] for r in rates}
    if by["hybrid"] <= by["popularity"]:
        logging.getLogger(__name__).error("hybrid hit rate %.5f does not beat popularity %.5f", by["hybrid"], by["popularity"])
    return spark.createDataFrame(rates, "method string, users bigint, hit_rate double")


def random_baseline(spark: SparkSession, data_dir: str, k: int = TOP_N, seed: int = 42) -> DataFrame:
    """Hit rate at k of a seeded uniform draw of unrated items, with its exact expectation."""
    ctx = ModelContext(spark, data_dir)
    truth = ctx.truth("test")
    users = _eval_users(ctx, truth)
    side = ctx.item_side(users=users)
    picks = sc.rank_items(ctx.features(users), side, [sc.Variant("random", "random", 0.0, k, seed)], ctx.mu)
    hit = picks.join(truth, ["user_id", "parent_asin"]).select("user_id").distinct().withColumn("hit", F.lit(1.0))
    rated = ctx.history.groupBy("user_id").agg(F.count(F.lit(1)).alias("h"))
    outside = truth.join(ctx.history.select("user_id", "parent_asin"), ["user_id", "parent_asin"], "left_anti") \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("t"))
    n_items = side.n_items
    e = F.lit(n_items) - F.coalesce("h", F.lit(0))
    t = F.coalesce("t", F.lit(0))
    # P(no hit) = C(E - t, k) / C(E, k) = prod_{j<k} (E - t - j) / (E - j)
    miss = F.aggregate(F.sequence(F.lit(0), F.lit(k - 1)), F.lit(1.0),
                       lambda acc, j: acc * F.when(j >= e, 1.0).otherwise(  # nothing is left to draw
                           F.greatest(e - t - j, F.lit(0)).cast("double") / (e - j)))
    per = (users.join(rated, "user_id", "left").join(outside, "user_id", "left").join(hit, "user_id", "left")
           .select(F.coalesce("hit", F.lit(0.0)).alias("hit"), (1.0 - miss).alias("p")))
    return per.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.avg("hit"), F.lit(0.0)).alias("hit_rate"),
                   F.coalesce(F.avg("p"), F.lit(0.0)).alias("expected"))


ALPHAS = (0.0, 0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def tune_alpha(spark: SparkSession, data_dir: str, k: int = TOP_N, alphas: tuple = ALPHAS) -> DataFrame:
    """NDCG, recall and RMSE on the validation split per hybrid weight; best by NDCG."""
    ctx = ModelContext(spark, data_dir)
    truth = ctx.truth("valid")
    users = _eval_users(ctx, truth)
    variants = [sc.Variant(str(i), "hybrid", a, k) for i, a in enumerate(alphas)]
    picks = sc.rank_items(ctx.features(users), ctx.item_side(users=users), variants, ctx.mu)
    m = _metrics(picks, truth, users, k, [v.name for v in variants]).select(
        F.col("variant").cast("int").alias("i"), "ndcg_at_k", "recall_at_k")
    pairs = read_ratings(spark, data_dir, "valid").select("user_id", "parent_asin", F.col("rating").alias("actual"))
    s = _pair_signals(ctx, pairs).select("actual", sc.clip_rating(F.col("rating_score")).alias("cf"),
                                         sc.clip_rating(F.col("content")).alias("cb"))
    table = spark.createDataFrame([(i, float(a)) for i, a in enumerate(alphas)], "i int, alpha double")
    per_alpha = (s.select("actual", "cf", "cb", F.explode(F.array(*[F.lit(i) for i in range(len(alphas))]))
                          .alias("i"))
                 .join(F.broadcast(table), "i")
                 .select("i", (F.col("alpha") * F.col("cf") + (1 - F.col("alpha")) * F.col("cb")
                               - F.col("actual")).alias("err"))
                 .groupBy("i").agg(F.sqrt(F.avg(F.col("err") ** 2)).alias("rmse")))
    out = table.join(m, "i", "left").join(per_alpha, "i", "left").select(
        "i", "alpha", F.coalesce("ndcg_at_k", F.lit(0.0)).alias("ndcg_at_k"),
        F.coalesce("recall_at_k", F.lit(0.0)).alias("recall_at_k"), "rmse")
    best = Window.orderBy(F.col("ndcg_at_k").desc(), F.col("i").asc())
    return out.withColumn("best", F.row_number().over(best) == 1).orderBy("i").select(
        "alpha", "ndcg_at_k", "recall_at_k", "rmse", "best")


CONTENT_PROBE_ITEMS = 64


def score_scale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of both halves per user, product-bias spread and a content-identity probe."""
    ctx = ModelContext(spark, data_dir)
    std = sc.standardization(ctx.features(), ctx.item_side(), ctx.mu)
    spread = std.agg(F.avg("pref_std").alias("preference_std_mean"), F.avg("content_std").alias("content_std_mean"))
    bias_std = ctx.model.items.agg(F.stddev_pop("bias").alias("item_bias_std"))
    probe = ctx.model.items.select("parent_asin").orderBy("parent_asin").limit(CONTENT_PROBE_ITEMS)
    ref_user = ctx.model.users.agg(F.min("user_id").alias("ref")).select("ref")
    n_users = ctx.model.users.agg(F.count(F.lit(1)).alias("nu"))
    listed = ctx.model.neighbours.join(F.broadcast(probe.withColumnRenamed("parent_asin", "neighbour_asin")), "neighbour_asin", "left_semi")
    content = sc.content_from_hits(sc.neighbour_hits(ctx.history, replace(ctx.model, neighbours=listed)), ctx.mu)
    mu = F.lit(ctx.mu)
    per_item = content.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("with_hit"), F.max("content").alias("hi"), F.min("content").alias("lo"))
    ref_vals = content.join(F.broadcast(ref_user), F.col("user_id") == F.col("ref")).select(
        "parent_asin", F.col("content").alias("ref_c"))
    checks = (probe.join(per_item, "parent_asin", "left").join(ref_vals, "parent_asin", "left")
              .join(F.broadcast(n_users), how="cross"))
    ref_c = F.coalesce("ref_c", mu)
    has_default = F.coalesce("with_hit", F.lit(0)) < F.col("nu")
    hi = F.greatest(F.coalesce("hi", mu), F.when(has_default, mu).otherwise(F.coalesce("hi", mu)))
    lo = F.least(F.coalesce("lo", mu), F.when(has_default, mu).otherwise(F.coalesce("lo", mu)))
    tol = 1e-8 + 1e-5 * F.abs(ref_c)
    same = (F.abs(hi - ref_c) <= tol) & (F.abs(lo - ref_c) <= tol)
    identical = checks.agg(F.coalesce(F.min(same.cast("int")), F.lit(1)).alias("ok")).select(
        (F.col("ok") == 1).alias("content_identical"))
    return (spread.join(bias_std, how="cross").join(identical, how="cross")
            .select("preference_std_mean", "content_std_mean", "item_bias_std", "content_identical",
                    F.col("content_identical").alias("fail_identical"),
                    (F.col("preference_std_mean") < 0.01).alias("fail_personal")))


def eval_user_sample(spark: SparkSession, data_dir: str, max_users: int = 5000, seed: int = 42) -> DataFrame:
    """Seeded uniform sample of at most max_users test users known to the model.

    Users are ordered by a seeded hash of their id and the first max_users
    kept: a distributed top-k, not a driver-side draw.
    """
    users = (read_ratings(spark, data_dir, "test").where(F.col("user_id").isNotNull())
             .select("user_id").distinct().join(read_model(spark, data_dir).users.select("user_id"),
                                                "user_id", "left_semi"))
    key = F.xxhash64(F.lit(seed), F.col("user_id"))
    return users.orderBy(key, F.col("user_id")).limit(max_users).select("user_id")


def personalization_report(spark: SparkSession, data_dir: str, alpha: float | None = None) -> DataFrame:
    """Do lists differ between shoppers, are scores free of flat ties, are histories small."""
    ctx = ModelContext(spark, data_dir)
    recs = _recommend(ctx, _alpha(ctx, alpha), 20)
    per_user = recs.groupBy("user_id").agg(
        F.transform(F.filter(F.sort_array(F.collect_list(F.struct("rank", "parent_asin"))),
                             lambda x: x["rank"] <= TOP_N), lambda x: x["parent_asin"]).alias("top10"),
        F.countDistinct(F.round("score", 9)).alias("distinct20"))
    lists = per_user.agg(F.count(F.lit(1)).alias("users"), F.countDistinct("top10").alias("distinct_lists"),
                         F.min("distinct20").alias("min_distinct_top20"))
    n_items = ctx.model.items.agg(F.count(F.lit(1)).alias("n"))
    hist = ctx.history.groupBy("user_id").agg(F.count(F.lit(1)).alias("h")).agg(F.max("h").alias("max_h"))
    out = lists.join(n_items, how="cross").join(hist, how="cross").select(
        "users", "distinct_lists", (F.col("distinct_lists") / F.col("users")).alias("list_share"),
        F.col("min_distinct_top20").cast("bigint").alias("min_distinct_top20"),
        (F.coalesce("max_h", F.lit(0)) / F.col("n")).alias("max_history_share"))
    return out.select("*", (F.col("list_share") > 0.7).alias("personal_ok"),
                      (F.col("min_distinct_top20") >= 19).alias("ties_ok"),
                      (F.col("max_history_share") < 0.01).alias("history_ok"))


# ---------------------------------------------------------------- older predictor


def _default_predictions(ctx: ModelContext, pairs: DataFrame) -> DataFrame:
    """cf, cb and blended prediction for arbitrary (user_id, parent_asin) pairs.

    Unknown users or products fall back through defaults: cf = mu, cb = 3.0
    without model product or history; cb = plain mean of the history when no
    rated product lists the target.
    """
    mu = F.lit(ctx.mu)
    g = sc.model_history(ctx.train, ctx.model, model_users_only=False)
    g_stats = g.groupBy("user_id").agg(F.count(F.lit(1)).alias("g_n"), F.avg("value").alias("g_mean"))
    u = ctx.model.users.select("user_id", F.col("factors").alias("u_fac"), F.col("bias").alias("b_u"))
    i = ctx.model.items.select("parent_asin", F.col("factors").alias("i_fac"), F.col("bias").alias("b_i"))
    keys = pairs.select("user_id", "parent_asin").distinct()
    nb = ctx.model.neighbours.select(F.col("parent_asin").alias("rated"), F.col("neighbour_asin").alias("parent_asin"),
                                     F.col("sim").cast("double").alias("sim"))
    hits = (keys.join(nb, "parent_asin").join(g.withColumnRenamed("parent_asin", "rated"), ["user_id", "rated"])
            .groupBy("user_id", "parent_asin").agg(F.sum(F.col("value") * F.col("sim")).alias("num"),
                                                   F.sum("sim").alias("den")))
    known_item = i.select("parent_asin", F.lit(True).alias("item_known"))
    x = (pairs.join(u, "user_id", "left").join(i, "parent_asin", "left").join(known_item, "parent_asin", "left")
         .join(g_stats, "user_id", "left").join(hits, ["user_id", "parent_asin"], "left"))
    cf = F.when(F.col("u_fac").isNotNull() & F.col("i_fac").isNotNull(),
                sc.clip_rating(mu + F.col("b_u") + F.col("b_i") + sc.dot("u_fac", "i_fac"))).otherwise(mu)
    cb = (F.when(F.col("item_known").isNull() | F.col("g_n").isNull(), F.lit(sc.NEUTRAL_RATING))
          .when(F.coalesce("den", F.lit(0.0)) > 0, F.col("num") / F.col("den"))
          .otherwise(F.col("g_mean")))
    return x.withColumn("cf", cf).withColumn("cb", cb).withColumn(
        "prediction", sc.clip_rating(F.lit(ctx.alpha) * F.col("cf") + F.lit(1 - ctx.alpha) * F.col("cb")))


def predict_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older predictor over every test row, answering for unknown users and products."""
    ctx = ModelContext(spark, data_dir)
    pairs = read_ratings(spark, data_dir, "test").select("user_id", "parent_asin")
    return _default_predictions(ctx, pairs).select("user_id", "parent_asin", "cf", "cb", "prediction")


def component_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the collaborative part, the content part and their blend, with improvements."""
    ctx = ModelContext(spark, data_dir)
    pairs = read_ratings(spark, data_dir, "test").select("user_id", "parent_asin", F.col("rating").alias("actual"))
    p = _default_predictions(ctx, pairs)
    agg = p.agg(F.sqrt(F.avg((F.col("cf") - F.col("actual")) ** 2)).alias("collaborative"),
                F.sqrt(F.avg((F.col("cb") - F.col("actual")) ** 2)).alias("content"),
                F.sqrt(F.avg((F.col("prediction") - F.col("actual")) ** 2)).alias("hybrid"),
                F.count(F.lit(1)).alias("pairs"))
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("component"), F.col(n).alias("rmse")) for n in ("collaborative", "content", "hybrid")
    ])).alias("r"), "pairs", "hybrid")
    return rows.select(F.col("r.component").alias("component"), F.col("r.rmse").alias("rmse"), "pairs",
                       F.when(F.col("r.component") == "hybrid", 0.0)
                       .otherwise(100.0 * (F.col("r.rmse") - F.col("hybrid")) / F.col("r.rmse")).alias("improvement"))


POPULAR_SHARE = 0.7


def _train_rows_per_product(ctx: ModelContext) -> DataFrame:
    return (ctx.train.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin")
            .agg(F.count(F.lit(1)).alias("rows")))


def longtail_mix(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Popular and long-tail picks per model user, ranked by the older predictor."""
    from recoforge.plans.dataset import popularity_threshold
    ctx = ModelContext(spark, data_dir)
    thr = float(popularity_threshold(spark, data_dir).collect()[0]["threshold"])
    side = ctx.item_side(_train_rows_per_product(ctx))
    v = sc.Variant("longtail", "longtail", ctx.alpha, n, threshold=thr)
    # read three times below; a second ranking could also order equal predictions differently
    picks = materialize(sc.rank_items(ctx.features(), side, [v], ctx.mu))
    n_pop = int(POPULAR_SHARE * n)
    quota = F.when(F.col("segment") == "popular", n_pop).otherwise(n - n_pop)
    picks = picks.withColumn("primary", F.col("rank") <= quota)
    primary = picks.where("primary")
    fill = picks.where(~F.col("primary"))
    n_primary = primary.groupBy("user_id").agg(F.count(F.lit(1)).alias("np"))
    w_fill = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("parent_asin").asc())
    fill = (fill.join(n_primary, "user_id", "left").withColumn("fr", F.row_number().over(w_fill))
            .where(F.col("fr") <= n - F.coalesce("np", F.lit(0))))
    seg_order = F.when(F.col("segment") == "popular", 0).otherwise(1)
    both = (primary.select("user_id", "parent_asin", "segment", "score", seg_order.alias("g"), "rank")
            .unionByName(fill.select("user_id", "parent_asin", "segment", "score", F.lit(2).alias("g"),
                                     F.col("fr").alias("rank"))))
    w = Window.partitionBy("user_id").orderBy("g", "rank")
    return both.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "parent_asin",
                       F.when(F.col("segment") == "popular", "popular").otherwise("long_tail").alias("segment"),
                       F.col("score").alias("prediction"))


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, diversity and popularity bias of the long-tail recommender's picks."""
    ctx = ModelContext(spark, data_dir)
    picks = longtail_mix(spark, data_dir)
    rows = ctx.train.where(F.col("parent_asin").isNotNull() & F.col("rating").isNotNull())
    per = rows.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("cnt"), F.avg("rating").alias("m"))
    train_stats = per.agg(F.count(F.lit(1)).alias("products"), F.avg("cnt").alias("mean_cnt"))
    rec = picks.select("parent_asin").distinct().join(per, "parent_asin", "left")
    rec_stats = rec.agg(F.count(F.lit(1)).alias("recommendable"),
                        F.avg(F.coalesce("cnt", F.lit(0))).alias("rec_cnt"), F.avg("m").alias("avg_rec_rating"))
    n_picks = picks.agg(F.count(F.lit(1)).alias("picks"))
    return (rec_stats.join(train_stats, how="cross").join(n_picks, how="cross")
            .select((F.col("recommendable") / F.col("products")).alias("coverage"),
                    (F.col("recommendable") / F.col("picks")).alias("diversity"),
                    (F.col("rec_cnt") / F.col("mean_cnt")).alias("popularity_bias"),
                    "avg_rec_rating", "recommendable"))


# ---------------------------------------------------------------- shoppers


def shopper_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated count and most-rated browse category of each model user."""
    ctx = ModelContext(spark, data_dir)
    return _shoppers(ctx)


def _shoppers(ctx: ModelContext, users: DataFrame | None = None) -> DataFrame:
    c = load_catalog(ctx.spark, ctx.data_dir)
    folded = buckets(c)
    names = category_index(folded).select("slug", "name")
    slug_of = folded.select(F.col("id").alias("parent_asin"), "slug")
    h = ctx.history
    mu_users = ctx.model.users.select("user_id")
    if users is not None:
        h = h.join(users, "user_id", "left_semi")
        mu_users = mu_users.join(users, "user_id", "left_semi")
    rated = h.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated"))
    per_slug = h.join(slug_of, "parent_asin").groupBy("user_id", "slug").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("parent_asin").alias("first"))
    top = top_k_per_group(per_slug, ["user_id"], [F.col("cnt").desc(), F.col("first").asc()], 1)
    top = top.join(F.broadcast(names), "slug", "left").select("user_id", F.col("name").alias("top_category"))
    return (mu_users.join(rated, "user_id", "left").join(top, "user_id", "left")
            .select("user_id", F.coalesce("rated", F.lit(0)).cast("bigint").alias("rated"), "top_category"))


SHOPPER_SCAN = 2000


def sample_shoppers(spark: SparkSession, data_dir: str, n: int = 10, scan: int = SHOPPER_SCAN) -> DataFrame:
    """Shoppers dealt one category at a time, longest histories first."""
    if not 1 <= n <= 100:
        raise ValueError("n must be within 1..100")
    ctx = ModelContext(spark, data_dir)
    first = ctx.model.users.select("user_id").orderBy("user_id").limit(max(n, scan))
    s = _shoppers(ctx, first)
    cat = F.coalesce(F.col("top_category"), F.lit("\u0000null"))
    w_in = Window.partitionBy(cat).orderBy(F.col("rated").desc(), F.col("user_id").asc())
    w_grp = Window.partitionBy(cat)
    dealt = s.select("*", F.row_number().over(w_in).alias("r"), F.count(F.lit(1)).over(w_grp).alias("g"),
                     F.min("user_id").over(w_grp).alias("f"))
    order = [F.col("r").asc(), F.col("g").desc(), F.col("f").asc()]
    top = dealt.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int").alias("position"),
                      "user_id", "rated", "top_category")


# ---------------------------------------------------------------- bundle checks


def model_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invariant of the stored bundle as one row: check, got, expected, ok."""
    return integrity_checks(read_model(spark, data_dir))


def model_summary(spark: SparkSession, data_dir: str, alpha: float | None = None) -> DataFrame:
    """Users, items, factors, hybrid weight in use and at training, catalogue size."""
    m = read_model(spark, data_dir)
    users = m.users.agg(F.count(F.lit(1)).alias("users"))
    items = m.items.agg(F.count(F.lit(1)).alias("items"))
    catalog = meta_dedup_first(spark, data_dir).agg(F.count(F.lit(1)).alias("catalog"))
    info = m.info.select(F.col("n_factors").cast("int").alias("factors"),
                         F.col("alpha").alias("alpha_at_training"))
    a = F.col("alpha_at_training") if alpha is None else F.lit(float(alpha))
    return (users.join(items, how="cross").join(info, how="cross").join(catalog, how="cross")
            .select("users", "items", "factors", a.alias("alpha"), "alpha_at_training", "catalog"))


# ---------------------------------------------------------------- neighbours


def similar_items(spark: SparkSession, data_dir: str, id: str | None = None, k: int = 8) -> DataFrame:
    """The k nearest stored neighbours of one model item; an unknown id raises KeyError."""
    m = read_valid_model(spark, data_dir)
    if id is None:
        id = m.items.agg(F.min("parent_asin")).collect()[0][0]
    if not m.items.where(F.col("parent_asin") == id).limit(1).collect():
        raise KeyError(f"unknown item {id!r}")
    rows = m.neighbours.where((F.col("parent_asin") == id) & (F.col("neighbour_asin") != id))
    top = top_k_per_group(rows, ["parent_asin"], [F.col("sim").desc(), F.col("neighbour_asin").asc()], k)
    return top.select("rank", "neighbour_asin", "sim")


def similar_items_all(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Top-k stored neighbours of every model item at once."""
    m = read_valid_model(spark, data_dir)
    rows = (m.neighbours.where(F.col("neighbour_asin") != F.col("parent_asin"))
            .join(m.items.select("parent_asin"), "parent_asin", "left_semi"))
    top = top_k_per_group(rows, ["parent_asin"], [F.col("sim").desc(), F.col("neighbour_asin").asc()], k)
    return top.select("parent_asin", "rank", "neighbour_asin", "sim")


# ---------------------------------------------------------------- whole evaluation job


def evaluate_model(spark: SparkSession, data_dir: str, k: int = TOP_N, alpha: float | None = None) -> DataFrame:
    """One report row: rating error, ranking metrics, baseline hit rates and score scale.

    The hybrid and the three baselines are ranked in one pass over the users.
    """
    ctx = ModelContext(spark, data_dir)
    a = _alpha(ctx, alpha)
    truth = ctx.truth("test")
    users = _eval_users(ctx, truth)
    picks = _baseline_picks(ctx, users, a, k)
    m = materialize(_metrics(picks, truth, users, k, METHODS))
    wide = m.groupBy().pivot("variant", ["hybrid", "popularity", "pure_collaborative", "pure_content"]).agg(
        F.first("hit_rate_at_k"))
    hyb = m.where(F.col("variant") == "hybrid").drop("variant")
    err = _error_summary(_predictions(ctx, "test", a))
    scale = score_scale_report(spark, data_dir)
    out = (err.join(hyb, how="cross").join(wide, how="cross").join(scale, how="cross")
           .select(F.lit(a).alias("alpha"), F.lit(k).alias("k"), "rmse", "mae", "pairs",
                   F.col("users_evaluated").cast("bigint").alias("users_evaluated"),
                   (F.col("recall_at_k") / k).alias("precision_at_k"), "recall_at_k", "ndcg_at_k",
                   "hit_rate_at_k", "popularity", "pure_collaborative", "pure_content", "hybrid",
                   "preference_std_mean", "content_std_mean", "item_bias_std", "content_identical",
                   (F.col("hybrid") <= F.col("popularity")).alias("fail_vs_popularity")))
    return out


def release_model(spark: SparkSession, data_dir: str, releases: str | None = None) -> DataFrame:
    """Run every gate on the stored model, and publish it below ``releases`` if all pass.

    A release is a folder of its own with the model's tables; it counts once its
    last table, ``model_info``, is complete. Releases before it stay untouched.
    """
    failed = model_integrity(spark, data_dir).where("not ok").count()
    one = lambda df: df.collect()[0]
    bounds = {"beats popularity": None, "beats random": None, "own lists": 0.7, "no ties": 19.0, "short histories": 0.01,
              "spread": 0.005, "renderable": 0.0}
    gates = [("integrity", float(failed), 0.0, failed == 0)]
    if failed:
        gates += [(name, None, None, False) for name in bounds]
    else:
        rates = {r["method"]: r["hit_rate"] for r in baseline_hit_rates(spark, data_dir).collect()}
        lists = one(personalization_report(spark, data_dir))
        bounds |= {"beats popularity": rates["popularity"], "beats random": 5 * one(random_baseline(spark, data_dir))["expected"]}
        unknown = (recommend_topn(spark, data_dir).select(F.col("parent_asin").alias("id")).distinct()
                   .join(load_catalog(spark, data_dir).select("id"), "id", "left_anti").count())
        values = [rates["hybrid"], rates["pure_collaborative"], lists["list_share"], lists["min_distinct_top20"],
                  lists["max_history_share"], one(score_scale_report(spark, data_dir))["preference_std_mean"], unknown]
        passes = {"no ties": float.__ge__, "short histories": float.__lt__, "renderable": float.__eq__}
        for (name, bound), value in zip(bounds.items(), values):
            value = None if value is None else float(value)
            gates.append((name, value, float(bound), value is not None and passes.get(name, float.__gt__)(value, float(bound))))
    if all(passed for *_, passed in gates):
        target = f"{releases}/{uuid.uuid4().hex}" if releases else scratch_path(spark, "released-model")
        for table in ("model_users", "model_items", "item_neighbours", "model_info"):
            read_table(spark, data_dir, table).write.parquet(f"{target}/{table}.parquet")
        logging.getLogger(__name__).info("model released to %s", target)
    return spark.createDataFrame(gates, "gate string, value double, bound double, passed boolean")


def write_evaluation(spark: SparkSession, data_dir: str, out_path: str, sweep: bool = False) -> dict:
    """Run the evaluation, log gate failures and write the report as one JSON document."""
    import json
    log = logging.getLogger(__name__)
    report = evaluate_model(spark, data_dir).collect()[0].asDict()
    if sweep:
        report["alpha_sweep"] = [r.asDict() for r in tune_alpha(spark, data_dir).collect()]
    if report["content_identical"]:
        log.error("score-scale gate failed: content scores are identical across users")
    if report["preference_std_mean"] is not None and report["preference_std_mean"] < 0.01:
        log.error("score-scale gate failed: preference spread below 0.01")
    if report["fail_vs_popularity"]:
        log.error("hybrid hit rate %.5f does not beat popularity %.5f", report["hybrid"] or 0,
                  report["popularity"] or 0)
    with open(out_path, "w", encoding="utf-8") as fh:
        json.dump(report, fh, indent=2, default=str)
    return report


def main(argv: list[str] | None = None) -> None:
    import argparse
    parser = argparse.ArgumentParser(description="Evaluate a stored model bundle.")
    parser.add_argument("--data", required=True, help="folder with the rating tables and the model bundle")
    parser.add_argument("--out", required=True, help="path of the JSON report")
    parser.add_argument("--sweep", action="store_true", help="also sweep the hybrid weight on validation")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    from recoforge.session import get_session
    write_evaluation(get_session(), args.data, args.out, args.sweep)


if __name__ == "__main__":
    main()
