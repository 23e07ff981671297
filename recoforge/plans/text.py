"""Content model and factorizations: tokens, TF-IDF, neighbour lists, ALS, SVD, bundle.

The training job turns the built interactions and the cleaned catalogue into
a versioned model bundle (model_users, model_items, item_neighbours,
model_info), the same layout the scoring jobs read.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.functions.text import english_stop_words, fold_text, tokens, unigrams_and_bigrams
from recoforge.operators import interactions as ops
from recoforge.operators import similarity as sim
from recoforge.operators.components import connected_components
from recoforge.operators.neighbour_index import similar_products
from recoforge.operators.ranking import global_row_number, materialize
from recoforge.operators.svd import truncated_svd
from recoforge.plans.catalog import load_catalog
from recoforge.plans.dataset import build_interactions, single_pass_filter, train_cells
from recoforge.session import scratch_path
from recoforge.sources.model import FORMAT_VERSION
from recoforge.sources.tables import read_ratings, read_table
from recoforge.operators.scoring import clip_rating

log = logging.getLogger(__name__)

# Model hyper-parameters.
N_FACTORS = 64
RANDOM_SEED = 42
ALS_ITERATIONS = 15
ALS_REG = 0.05
ALS_CONFIDENCE = 40.0
RATING_SCALE = 5.0
HYBRID_ALPHA = 0.9


# ---------------------------------------------------------------- content model


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(spark, data_dir).select(F.col("id").alias("parent_asin"), "text")


def _n_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def _tf(spark: SparkSession, data_dir: str, stop: list[str] | None = None) -> DataFrame:
    stop = english_stop_words() if stop is None else stop
    return sim.term_frequencies(document_terms(_docs(spark, data_dir), stop))


def document_terms(docs: DataFrame, stop: list[str]) -> DataFrame:
    """(parent_asin, terms): each step in its own projection, so the Python fold
    runs once per text and the token array is built once."""
    folded = docs.select("parent_asin", fold_text(F.col("text")).alias("folded"))
    toks = folded.select("parent_asin", tokens(F.col("folded"), stop, folded=True).alias("toks"))
    return toks.select("parent_asin", unigrams_and_bigrams(F.col("toks")).alias("terms"))


def tokenize_ngrams(spark: SparkSession, data_dir: str, stop: list[str] | None = None) -> DataFrame:
    """(parent_asin, term, tf): folded tokens and adjacent bigrams of each product's content text."""
    return _tf(spark, data_dir, stop)


def tfidf_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.vocabulary(_tf(spark, data_dir), _n_docs(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = materialize(document_terms(_docs(spark, data_dir), english_stop_words()))
    tf, n = sim.term_frequencies(terms), terms.agg(F.count(F.lit(1)).alias("n"))
    return sim.tfidf(tf, sim.vocabulary(tf, n), n)


def content_sim_topk(spark: SparkSession, data_dir: str, k: int = sim.TOP_K) -> DataFrame:
    """Each product's 50 most similar other products by cosine of TF-IDF weights."""
    w = tfidf_weights(spark, data_dir)
    return sim.cosine_top_k(w, k).select("parent_asin", "neighbour_asin", "sim", "rank")


def approx_similar_items(spark: SparkSession, data_dir: str, k: int = sim.TOP_K) -> DataFrame:
    """Similar products of every product from an index of their rare terms, for catalogues too large to compare all pairs."""
    return similar_products(tfidf_weights(spark, data_dir), k, sim.SIM_FLOOR)


# ---------------------------------------------------------------- factorizations


def _indexed(cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dense 0-based integer ids for users and items (id order), and the indexed cells."""
    users = global_row_number(cells.select("user_id").distinct(), [F.col("user_id").asc()], "u")
    items = global_row_number(cells.select("parent_asin").distinct(), [F.col("parent_asin").asc()], "i")
    users = users.select("user_id", (F.col("u") - 1).cast("int").alias("u"))
    items = items.select("parent_asin", (F.col("i") - 1).cast("int").alias("i"))
    return users, items, cells.join(users, "user_id").join(items, "parent_asin")


def fit_als(cells: DataFrame, rank: int = N_FACTORS, iterations: int = ALS_ITERATIONS, reg: float = ALS_REG,
            confidence: float = ALS_CONFIDENCE, seed: int = RANDOM_SEED, solver: str = "exact") -> DataFrame:
    """Implicit-feedback ALS on summed cells: (kind, id, factors).

    Preference 1 on observed cells with confidence 1 + confidence * value / 5,
    0 elsewhere. ``solver="exact"`` solves every row with the plain ridge
    penalty (``operators.als``); ``solver="spark"`` uses ``pyspark.ml``'s ALS,
    which scales the penalty by each row's number of observed cells.
    """
    if solver == "exact":
        from recoforge.operators import als as exact
        uf, itf = exact.fit(cells, rank, iterations, reg, confidence, RATING_SCALE, seed)
        return (uf.select(F.lit("user").alias("kind"), "id", F.col("f").cast("array<float>").alias("factors"))
                .unionByName(itf.select(F.lit("item").alias("kind"), "id",
                                        F.col("f").cast("array<float>").alias("factors"))))
    users, items, x = _indexed(cells)
    x = x.select("u", "i", (F.col("rating") / RATING_SCALE).alias("r"))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, implicitPrefs=True, alpha=confidence,
              userCol="u", itemCol="i", ratingCol="r", seed=seed, nonnegative=False,
              coldStartStrategy="nan", checkpointInterval=5)
    model = als.fit(x)
    uf = model.userFactors.join(users, F.col("id") == F.col("u")).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"),
        F.col("features").cast("array<float>").alias("factors"))
    itf = model.itemFactors.join(items, F.col("id") == F.col("i")).select(
        F.lit("item").alias("kind"), F.col("parent_asin").alias("id"),
        F.col("features").cast("array<float>").alias("factors"))
    return uf.unionByName(itf)


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS factors of the built training cells (rank 64, 15 iterations)."""
    return fit_als(train_cells(spark, data_dir))


def _with_approximation(residual_cells: DataFrame, k: int) -> DataFrame:
    """Each cell's residual and its value in the best approximation of rank k."""
    cells = materialize(residual_cells.select("user_id", "parent_asin", "residual"))
    users, items, _ = truncated_svd(cells.withColumnRenamed("residual", "value"), k, RANDOM_SEED)
    found = (cells.join(users.select(F.col("id").alias("user_id"), F.col("x").alias("u")), "user_id")
             .join(items.select(F.col("id").alias("parent_asin"), F.col("x").alias("v")), "parent_asin"))
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return found.select("user_id", "parent_asin", "residual", dot.alias("approx"))


def svd_factors(spark: SparkSession, data_dir: str, k: int = N_FACTORS) -> DataFrame:
    """Residual and its rank-k approximation on every observed training cell."""
    return _with_approximation(ops.residuals(train_cells(spark, data_dir)), k)


def mean_bias_factors(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The older factor model: undamped biases, and 30 factors of what they leave, on users and products with five ratings."""
    cells = ops.cells(single_pass_filter(spark, data_dir).where("rating > 0"))
    return _with_approximation(ops.undamped_residuals(materialize(cells)), k)


# ---------------------------------------------------------------- training job


def train_bundle(spark: SparkSession, data_dir: str, out_dir: str, k: int = N_FACTORS,
                 alpha: float = HYBRID_ALPHA) -> str:
    """Train every part of the model and write a versioned bundle to ``out_dir``."""
    built = build_interactions(spark, data_dir).checkpoint(eager=True)
    cells = ops.cells(built.where(F.col("rating").isNotNull())).checkpoint(eager=True)
    mu = cells.agg(F.sum("rating") / F.count(F.lit(1))).collect()[0][0]
    bu = ops.user_biases(cells)
    bi = ops.item_biases(cells, bu)
    res = ops.residuals(cells).checkpoint(eager=True)
    uf, itf, sigma = truncated_svd(res.select("user_id", "parent_asin", F.col("residual").alias("value")), k, RANDOM_SEED)
    als = fit_als(cells, rank=k).checkpoint(eager=True)
    users = (bu.select("user_id", F.col("bias").cast("float").alias("bias"))
             .join(uf.select(F.col("id").alias("user_id"), F.col("x").cast("array<float>").alias("factors")),
                   "user_id")
             .join(als.where(F.col("kind") == "user").select(F.col("id").alias("user_id"),
                                                               F.col("factors").alias("als_factors")), "user_id"))
    items = (bi.select("parent_asin", F.col("bias").cast("float").alias("bias"))
             .join(itf.select(F.col("id").alias("parent_asin"),
                              F.col("x").cast("array<float>").alias("factors")), "parent_asin")
             .join(als.where(F.col("kind") == "item").select(F.col("id").alias("parent_asin"),
                                                               F.col("factors").alias("als_factors")), "parent_asin"))
    model_ids = items.select("parent_asin")
    catalog = load_catalog(spark, data_dir).join(model_ids.withColumnRenamed("parent_asin", "id"), "id", "left_semi")
    stop = english_stop_words()
    tf = sim.term_frequencies(document_terms(catalog.select(F.col("id").alias("parent_asin"), "text"), stop))
    n = catalog.agg(F.count(F.lit(1)).alias("n"))
    neighbours = sim.cosine_top_k(sim.tfidf(tf, sim.vocabulary(tf, n), n)).select(
        "parent_asin", "neighbour_asin", F.col("sim").cast("float").alias("sim"))
    info = spark.createDataFrame(
        [(FORMAT_VERSION, float(mu), float(alpha), int(len(sigma)), sigma, dt.datetime.now(dt.timezone.utc)
          .replace(tzinfo=None))],
        "format_version int, global_mean double, alpha double, n_factors int, sigma array<double>, "
        "trained_at timestamp")
    users.select("user_id", "factors", "als_factors", "bias").write.mode("overwrite").parquet(
        os.path.join(out_dir, "model_users.parquet"))
    items.select("parent_asin", "factors", "als_factors", "bias").write.mode("overwrite").parquet(
        os.path.join(out_dir, "model_items.parquet"))
    neighbours.write.mode("overwrite").parquet(os.path.join(out_dir, "item_neighbours.parquet"))
    info.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "model_info.parquet"))
    catalog.drop("text").orderBy("id").write.mode("overwrite").json(os.path.join(out_dir, "catalog.jsonl"))
    return out_dir


def train_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and write a bundle into the shared checkpoint folder; returns its integrity report."""
    from recoforge.plans.model import model_integrity
    out = train_bundle(spark, data_dir, scratch_path(spark, "model-bundle"))
    return model_integrity(spark, out)


def als_block_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the implicit fit keep separate groups of shoppers apart?

    Shoppers that a chain of shared products links are one block. For each
    shopper: the mean predicted preference over the products of the own block,
    and over all others (null if there are none).
    """
    rows = ops.drop_null_keys(read_table(spark, data_dir, "ratings_blocks"))
    cells = materialize(ops.cells(rows))
    factors = materialize(fit_als(cells))
    node = lambda kind, column: F.concat(F.lit(kind), F.col(column))
    found = connected_components(cells.select(node("u", "user_id").alias("a"), node("i", "parent_asin").alias("b")))
    found = materialize(found.select(F.substring("node", 1, 1).alias("_kind"), F.expr("substring(node, 2)").alias("id"), "component"))
    users, items = found.where("_kind = 'u'"), found.where("_kind = 'i'")
    vectors = lambda kind: factors.where(F.col("kind") == kind).select("id", "factors")
    sums = (items.join(vectors("item"), "id").select("component", F.posexplode("factors").alias("at", "x"))
            .groupBy("component", "at").agg(F.sum("x").alias("x"), F.count(F.lit(1)).alias("n")))
    total = sums.groupBy("at").agg(F.sum("x").alias("all_x"), F.sum("n").alias("all_n"))  # one row for each factor
    parts = sums.join(F.broadcast(total), "at").withColumns({
        "own": F.col("x") / F.col("n"), "other": (F.col("all_x") - F.col("x")) / F.nullif(F.col("all_n") - F.col("n"), F.lit(0))})
    vector = lambda c: F.transform(F.array_sort(F.collect_list(F.struct("at", c))), lambda v: v[c]).alias(c)
    means = parts.groupBy("component").agg(F.first("n").alias("products"), vector("own"), vector("other"))
    blocks = users.groupBy("component").agg(F.min("id").alias("block"))
    dot = lambda c: F.aggregate(F.zip_with("factors", c, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    return (users.join(blocks, "component").join(means, "component").join(vectors("user"), "id")
            .select(F.col("id").alias("user_id"), "block", "products", dot("own").alias("own"), dot("other").alias("other")))


def item_text_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewed product's latest title and all its review texts, in the order of the review file.

    Blank titles and texts are left out. Texts of a product are joined by one space.
    """
    reviews = read_table(spark, data_dir, "reviews").where("parent_asin is not null")
    some = lambda c: F.when(F.trim(c) != "", F.col(c))
    texts = F.transform(F.array_sort(F.collect_list(F.when(some("text").isNotNull(), F.struct("review_no", "text")))), lambda r: r["text"])
    title = F.max_by("title", F.when(some("title").isNotNull(), F.struct("timestamp", "review_no")))
    return (reviews.groupBy("parent_asin").agg(title.alias("title"), texts.alias("texts"))
            .select("parent_asin", F.concat_ws(" ", "title", "texts").alias("text")))


GRID_FACTORS = (8, 16, 32, 64)
GRID_ALPHAS = (0.5, 0.7, 0.9, 1.0)


def grid_search(spark: SparkSession, data_dir: str, factors: tuple = GRID_FACTORS,
                alphas: tuple = GRID_ALPHAS) -> DataFrame:
    """Validation RMSE of the explicit model for each factor count and hybrid weight.

    One SVD at the largest factor count serves every smaller count (leading
    singular triplets are nested). The content half of the blend is the
    damped item-mean prediction mu + b_i, since this search runs before any
    neighbour lists exist. best marks the lowest RMSE.
    """
    cells = train_cells(spark, data_dir).checkpoint(eager=True)
    res = ops.residuals(cells).checkpoint(eager=True)
    uf, itf, _ = truncated_svd(res.select("user_id", "parent_asin", F.col("residual").alias("value")), max(factors), RANDOM_SEED)
    bu = ops.user_biases(cells).select("user_id", F.col("bias").alias("bu"))
    bi = ops.item_biases(cells).select("parent_asin", F.col("bias").alias("bi"))
    mu = cells.agg((F.sum("rating") / F.count(F.lit(1))).alias("mu"))
    valid = (ops.drop_null_keys(read_ratings(spark, data_dir, "valid"))
             .join(uf.select(F.col("id").alias("user_id"), F.col("x").alias("uf")), "user_id")
             .join(itf.select(F.col("id").alias("parent_asin"), F.col("x").alias("vf")), "parent_asin")
             .join(bu, "user_id").join(bi, "parent_asin").join(F.broadcast(mu), how="cross"))
    grid = [(f, a) for f in factors for a in alphas]
    cols = []
    for g, (f, a) in enumerate(grid):
        d = F.aggregate(F.zip_with(F.slice("uf", 1, f), F.slice("vf", 1, f), lambda x, y: x * y),
                        F.lit(0.0), lambda acc, x: acc + x)
        cf = clip_rating(F.col("mu") + F.col("bu") + F.col("bi") + d)
        cb = clip_rating(F.col("mu") + F.col("bi"))
        err = a * cf + (1 - a) * cb - F.col("rating")
        cols.append(F.sqrt(F.avg(err * err)).alias(f"r{g}"))
    agg = valid.agg(*cols, F.count(F.lit(1)).alias("pairs"))
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("factors"), F.lit(float(a)).alias("alpha"), F.col(f"r{g}").alias("rmse"))
        for g, (f, a) in enumerate(grid)])).alias("g"), "pairs")
    out = rows.select("g.factors", "g.alpha", "g.rmse", "pairs")
    best = out.agg(F.min("rmse").alias("best_rmse"))
    return out.join(F.broadcast(best), how="cross").select(
        "factors", "alpha", "rmse", "pairs", (F.col("rmse") == F.col("best_rmse")).alias("best"))
