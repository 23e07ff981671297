"""Hybrid scoring over a stored model: content scores, standardisation, top-N.

Signals for a (user u, item i) pair:
  preference  = als_u . als_i                         (implicit ALS, ranking half)
  rating      = mu + b_u + b_i + fac_u . fac_i        (explicit SVD half)
  content     = sum_j H(u, j) sim(j -> i) / sum_j sim(j -> i) over rated j whose
                stored neighbour list holds i; mu when there is no such j

Ranking standardises both halves per user over the whole catalogue of N
items (population mean and standard deviation, 0 when the spread is below
1e-12) and blends them: score = alpha z_pref + (1 - alpha) z_content.

The per-user moments come in closed form, so no user x item table is ever
materialised:
  preference: mean = u . vbar, variance = u' C u with vbar, C the mean and
              covariance of the item vectors (one k x k aggregate),
  content:    only items with a neighbour hit differ from mu, so with
              d = content - mu over the hits, mean = mu + sum(d) / N and
              variance = sum(d^2) / N - (sum(d) / N)^2.

Top-N per user needs every item's preference. Users are dealt into buckets, one
for each task. All items pass by them in blocks; the task multiplies their
vectors, applies the history mask and keeps an exact top-n per user over all
blocks so far. Users and items are written once, however many blocks and buckets
there are. Item vectors never pass through the driver.

Neighbour hits are many times more than ratings, so they never travel: users
bring what they rated, items bring the neighbour lists that name them, and each
task finds the hits between the two.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoforge.operators.blocks import each_with_all, packed, unpacked
from recoforge.operators.ranking import global_row_number, materialize
from recoforge.sources.model import ModelBundle

STD_FLOOR = 1e-12
CONTENT_DEN_FLOOR = 1e-9
RATING_MIN = 1.0
RATING_MAX = 5.0
# Fallback content prediction of the older predictor when nothing is known.
NEUTRAL_RATING = 3.0

# Users of a task, and items that it holds at a time, about. They come in pieces, each with a copy of the users.
USERS_PER_BUCKET = 10_000
LEAST_BUCKETS = 12
ITEMS_PER_BLOCK = 100_000
ITEMS_PER_PIECE = 10_000
# Upper bound on user x item cells held in memory by one task at a time.
CELLS_PER_CHUNK = 4_000_000
# Users whose neighbour hits a task holds at a time, where nothing else is needed.
USERS_PER_STEP = 500


# ---------------------------------------------------------------- histories and hits


def model_history(ratings_train: DataFrame, model: ModelBundle, model_users_only: bool = True) -> DataFrame:
    """H(u): summed training ratings of model users on model items (user_id, parent_asin, value).

    With ``model_users_only=False`` any user's rows on model items are kept
    (the older predictor answers for users outside the model).
    """
    rows = ratings_train.where(F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull()
                               & F.col("rating").isNotNull())
    rows = rows.join(model.items.select("parent_asin"), "parent_asin", "left_semi")
    if model_users_only:
        rows = rows.join(model.users.select("user_id"), "user_id", "left_semi")
    return rows.groupBy("user_id", "parent_asin").agg(F.sum(F.col("rating").cast("double")).alias("value"))


def neighbour_hits(history: DataFrame, model: ModelBundle) -> DataFrame:
    """num and den per (user, target item) over rated items whose stored list holds the target."""
    nb = (model.neighbours.join(model.items.select(F.col("parent_asin").alias("neighbour_asin")),
                                "neighbour_asin", "left_semi")
          .select(F.col("parent_asin").alias("rated"), F.col("neighbour_asin").alias("target"),
                  F.col("sim").cast("double").alias("sim")))
    joined = history.join(nb, history.parent_asin == nb.rated)
    return joined.groupBy("user_id", F.col("target").alias("parent_asin")).agg(
        F.sum(F.col("value") * F.col("sim")).alias("num"), F.sum("sim").alias("den"))


def content_from_hits(hits: DataFrame, mu: float) -> DataFrame:
    """Content score per hit: num / den when den > 1e-9, else mu."""
    return hits.withColumn("content", F.when(F.col("den") > CONTENT_DEN_FLOOR, F.col("num") / F.col("den"))
                           .otherwise(F.lit(mu)))


# ---------------------------------------------------------------- item side


@dataclass
class ItemSide:
    """Moments of the item vectors, the sizes of both sides, and the items with their popularity and incoming neighbour lists."""
    n_items: int
    n_users: int
    vbar: np.ndarray
    cov: np.ndarray
    items: DataFrame | None = None


def _moment_partials(batches):
    k = None
    n = 0
    s = None
    ss = None
    for pdf in batches:
        if len(pdf) == 0:
            continue
        v = np.stack(pdf["als_factors"].to_numpy()).astype(np.float64)
        if k is None:
            k = v.shape[1]
            s = np.zeros(k)
            ss = np.zeros((k, k))
        n += v.shape[0]
        s += v.sum(axis=0)
        ss += v.T @ v
    if k is not None:
        yield pd.DataFrame({"n": [n], "s": [s.tolist()], "ss": [ss.ravel().tolist()]})


def item_moments(items: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean vector and population covariance of the items' ALS vectors.

    Each partition reduces its items to (n, sum, sum of outer products); the
    driver adds one k x k partial per partition.
    """
    schema = "n long, s array<double>, ss array<double>"
    parts = items.select("als_factors").mapInPandas(_moment_partials, schema).collect()
    if not parts:
        return 0, np.zeros(0), np.zeros((0, 0))
    n = sum(p["n"] for p in parts)
    s = np.sum([np.asarray(p["s"]) for p in parts], axis=0)
    k = s.shape[0]
    ss = np.sum([np.asarray(p["ss"]).reshape(k, k) for p in parts], axis=0)
    vbar = s / n
    cov = ss / n - np.outer(vbar, vbar)
    return n, vbar, cov


def linked_items(model: ModelBundle) -> DataFrame:
    """(parent_asin, item, sources, sims): model items numbered in id order, with the items whose stored lists name them."""
    numbers = global_row_number(model.items.select("parent_asin"), [F.col("parent_asin").asc()], "item").select(
        "parent_asin", (F.col("item") - 1).cast("int").alias("item"))
    source = numbers.select("parent_asin", F.col("item").alias("source"))
    links = (model.neighbours.join(source, "parent_asin").groupBy(F.col("neighbour_asin").alias("parent_asin"))
             .agg(F.collect_list(F.struct("source", F.col("sim").cast("float").alias("sim"))).alias("links")))
    return materialize(numbers.join(links, "parent_asin", "left").select(
        "parent_asin", "item", F.coalesce("links.source", F.array().cast("array<int>")).alias("sources"),
        F.coalesce("links.sim", F.array().cast("array<float>")).alias("sims")))


def item_side(model: ModelBundle, links: DataFrame, popularity: DataFrame, train_rows: DataFrame | None = None,
              n_users: int | None = None) -> ItemSide:
    """Moments and items for ranking.

    ``links``: the result of ``linked_items``.
    ``popularity``: (parent_asin, popularity) for every model item.
    ``train_rows``: (parent_asin, rows) training row counts, used by the
    popular/long-tail mix; missing products count 0.
    ``n_users``: how many users are ranked, if not all of the model.
    """
    n, vbar, cov = item_moments(model.items)
    items = model.items.join(links, "parent_asin").join(popularity, "parent_asin", "left")
    items = items.join(train_rows, "parent_asin", "left") if train_rows is not None else items.withColumn("rows", F.lit(0))
    items = items.select("parent_asin", "item", "sources", "sims", "als_factors", "factors", "bias",
                         F.coalesce("popularity", F.lit(0)).alias("popularity"), F.coalesce("rows", F.lit(0)).alias("rows"))
    return ItemSide(n, model.users.count() if n_users is None else n_users, vbar, cov, items)


# ---------------------------------------------------------------- user side


def rated_items(history: DataFrame, links: DataFrame) -> DataFrame:
    """(user_id, rated, ratings): the numbers of the items that a user rated, and the summed ratings."""
    cells = history.join(links.select("parent_asin", "item"), "parent_asin")
    return materialize(cells.groupBy("user_id").agg(F.collect_list(F.struct("item", "value")).alias("h"))
                       .select("user_id", F.col("h.item").alias("rated"), F.col("h.value").alias("ratings")))


def user_features(model: ModelBundle, history: DataFrame, links: DataFrame, mu: float,
                  users: DataFrame | None = None) -> DataFrame:
    """One row per model user with factors, rated items as arrays, and the summed
    deviations of content scores from ``mu`` (d1) and of their squares (d2).

    Arrays are bounded by the number of distinct items a user rated, never by
    the user's row count.
    """
    u = model.users.select("user_id", "als_factors", "factors", F.col("bias").cast("double").alias("bias"))
    if users is not None:
        u = u.join(users, "user_id", "left_semi")
        history = history.join(users, "user_id", "left_semi")
    rated = rated_items(history, links)
    return (u.join(rated, "user_id", "left").join(_content_sums(rated, links, mu), "user_id", "left")
            .select("user_id", "als_factors", "factors", "bias",
                    F.coalesce("rated", F.array().cast("array<int>")).alias("rated"),
                    F.coalesce("ratings", F.array().cast("array<double>")).alias("ratings"),
                    F.coalesce("d1", F.lit(0.0)).alias("d1"), F.coalesce("d2", F.lit(0.0)).alias("d2")))


def content_moments(d1, d2, n_items: int, mu: float):
    mean_d = d1 / n_items
    var = np.maximum(d2 / n_items - mean_d * mean_d, 0.0)
    return mu + mean_d, np.sqrt(var)


def preference_moments(u: np.ndarray, vbar: np.ndarray, cov: np.ndarray):
    mean = u @ vbar
    var = np.maximum(np.einsum("ij,jk,ik->i", u, cov, u), 0.0)
    return mean, np.sqrt(var)


def standardization(features: DataFrame, side: ItemSide, mu: float) -> DataFrame:
    """Per-user mean and population std of preference and content over all N items."""
    vbar, cov, n = side.vbar, side.cov, side.n_items

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            u = np.stack(pdf["als_factors"].to_numpy()).astype(np.float64)
            pm, ps = preference_moments(u, vbar, cov)
            cm, cs = content_moments(pdf["d1"].to_numpy(np.float64), pdf["d2"].to_numpy(np.float64), n, mu)
            yield pd.DataFrame({"user_id": pdf["user_id"], "pref_mean": pm, "pref_std": ps,
                                "content_mean": cm, "content_std": cs})

    schema = "user_id string, pref_mean double, pref_std double, content_mean double, content_std double"
    return features.select("user_id", "als_factors", "d1", "d2").mapInPandas(run, schema)


# ---------------------------------------------------------------- ranking engine


@dataclass
class Variant:
    """One ranking to produce per user.

    kind: 'hybrid' (alpha blend of z-scores), 'preference', 'content',
    'popularity', 'random' (seeded uniform draw of unrated items) or
    'longtail' (older predictor, popular and long-tail quotas).
    """
    name: str
    kind: str = "hybrid"
    alpha: float = 0.9
    top_n: int = 10
    seed: int = 42
    threshold: float = 0.0


OUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("collaborative", T.DoubleType()),
    T.StructField("content", T.DoubleType()),
    T.StructField("segment", T.StringType()),
    T.StructField("rated", T.LongType()),
])


def _user_seed(user_id: str) -> int:
    return int.from_bytes(hashlib.blake2b(user_id.encode("utf-8"), digest_size=8).digest(), "big")


def _uniform(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Numbers in [0, 1) from 64-bit hashes and a seed."""
    x = (hashes ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(11)) * 2.0 ** -53


def _top(score: np.ndarray, n: int, order_idx: np.ndarray) -> np.ndarray:
    """Indices of the n best finite scores, score descending then position ascending."""
    ok = np.flatnonzero(np.isfinite(score))
    if n <= 0 or ok.size == 0:
        return ok[:0]
    if ok.size > n:
        kth = np.partition(score[ok], ok.size - n)[ok.size - n]
        ok = ok[score[ok] >= kth]
    sel = ok[np.lexsort((order_idx[ok], -score[ok]))]
    return sel[:n]


def _leading(score: np.ndarray, n: int) -> list[np.ndarray]:
    """For each row some positions, ascending, among which are its n best finite scores (of equal ones, the first).

    The n-th best of the maxima of many stretches is a bound that at least n scores reach.
    """
    rows, m = score.shape
    parts = min(m, 16 * n)
    maxima = score[:, :m // parts * parts].reshape(rows, parts, -1).max(axis=2)
    bound = np.partition(maxima, parts - min(n, parts), axis=1)[:, parts - min(n, parts), None]
    row, at = np.nonzero(score > bound)
    tied_row, tied_at = np.nonzero((score == bound) & np.isfinite(score))
    first = np.arange(len(tied_row)) - np.searchsorted(tied_row, tied_row) < n
    row, at = np.append(row, tied_row[first]), np.append(at, tied_at[first])
    order = np.lexsort((at, row))
    return np.split(at[order], np.searchsorted(row[order], np.arange(1, rows)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return np.asarray(column.combine_chunks().flatten(), dtype=np.float64).reshape(len(column), -1)


class _Links:
    """The neighbour lists that lead to the items of one block, by the rated item."""

    def __init__(self, items: pa.Table):
        sources = items["sources"].combine_chunks()
        source = np.asarray(sources.flatten())
        order = np.argsort(source, kind="stable")
        self.source = source[order]
        self.target = np.repeat(np.arange(len(sources), dtype=np.int32), np.asarray(sources.value_lengths()))[order]
        self.sim = np.asarray(items["sims"].combine_chunks().flatten(), dtype=np.float64)[order]

    def hits(self, user: np.ndarray, rated: np.ndarray, ratings: np.ndarray):
        """user, position in the block, num and den of each hit, ordered by user and position."""
        first, end = np.searchsorted(self.source, rated), np.searchsorted(self.source, rated, "right")
        n = end - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        user, target, sim = np.repeat(user, n), self.target[at], self.sim[at]
        order = np.lexsort((target, user))
        user, target = user[order], target[order]
        start = np.flatnonzero(np.append(True, (np.diff(user) != 0) | (np.diff(target) != 0))[:len(user)])
        if not len(start):
            return user, target, np.zeros(0), np.zeros(0)
        num, den = (np.add.reduceat(v[order], start) for v in (np.repeat(ratings, n) * sim, sim))
        return user[start], target[start], num, den


def _rated_by(users: pa.Table):
    """user's row, rated item and rating of every cell of these users."""
    rated = users["rated"].combine_chunks()
    return (np.repeat(np.arange(len(users)), np.asarray(rated.value_lengths())), np.asarray(rated.flatten()),
            np.asarray(users["ratings"].combine_chunks().flatten(), dtype=np.float64))


def _content(num: np.ndarray, den: np.ndarray, mu: float) -> np.ndarray:
    return np.where(den > CONTENT_DEN_FLOOR, num / np.where(den > 0, den, 1.0), mu)


def _meet(users: DataFrame, items: DataFrame, n_users: int, n_items: int, prepare, schema, merge=None) -> DataFrame:
    """Let every bucket of users meet all items, block after block.

    ``prepare`` gets the items of a block in id order and returns the function
    that yields the results for some users. ``merge`` reduces the results of
    several blocks to those that stay; without it, all are returned.
    """
    most = ITEMS_PER_BLOCK
    per_piece = min(ITEMS_PER_PIECE, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users, block, found = None, [], []

        def results() -> Iterator[pa.Table]:
            items = pa.concat_tables(sorted(block, key=lambda piece: piece["item"][0].as_py()))
            block.clear()
            for result in prepare(items)(users):
                if merge is None:
                    yield result
                else:
                    found[:] = [merge(pa.concat_tables([*found, result]))]

        for batch in batches:
            for piece, bucket in zip(batch.column("items"), batch.column("users")):
                users = unpacked(bucket) if users is None else users  # a task has one bucket
                block.append(unpacked(piece))
                if sum(map(len, block)) + per_piece > most:
                    for result in results():
                        yield from result.to_batches()
        for result in [*(results() if block else []), *found]:
            yield from result.to_batches()

    n_buckets = max(LEAST_BUCKETS, math.ceil(n_users / USERS_PER_BUCKET))
    buckets = packed(users, n_buckets, F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)), "user_id", "users")
    pieces = packed(items, max(1, math.ceil(n_items / per_piece)), F.floor(F.col("item") / per_piece), "item", "items")
    return each_with_all(buckets, pieces).mapInArrow(run, schema)


def _content_sums(rated: DataFrame, links: DataFrame, mu: float) -> DataFrame:
    """(user_id, d1, d2) of users who rated something."""
    def prepare(items: pa.Table):
        lists = _Links(items)

        def sums(users: pa.Table) -> Iterator[pa.Table]:
            for at in range(0, len(users), USERS_PER_STEP):
                some = users.slice(at, USERS_PER_STEP)
                user, _, num, den = lists.hits(*_rated_by(some))
                d = _content(num, den, mu) - mu
                yield pa.table({"user_id": some["user_id"], "d1": np.bincount(user, d, len(some)), "d2": np.bincount(user, d * d, len(some))})
        return sums

    parts = _meet(rated, links.select("parent_asin", "item", "sources", "sims"), rated.count(), links.count(), prepare,
                  "user_id string, d1 double, d2 double")
    return parts.groupBy("user_id").agg(F.sum("d1").alias("d1"), F.sum("d2").alias("d2"))


def content_scores(rated: DataFrame, links: DataFrame, mu: float) -> DataFrame:
    """(user_id, parent_asin, num, den, content) of every neighbour hit.

    All lists that name an item are in its block, so that each task finishes
    its hits and none of them travels.
    """
    def prepare(items: pa.Table):
        lists, names = _Links(items), items["parent_asin"].combine_chunks()

        def scores(users: pa.Table) -> Iterator[pa.Table]:
            for at in range(0, len(users), USERS_PER_STEP):
                some = users.slice(at, USERS_PER_STEP)
                user, item, num, den = lists.hits(*_rated_by(some))
                yield pa.table({"user_id": some["user_id"].combine_chunks().take(pa.array(user)), "parent_asin": names.take(pa.array(item)),
                                "num": num, "den": den, "content": _content(num, den, mu)})
        return scores

    return _meet(rated, links.select("parent_asin", "item", "sources", "sims"), rated.count(), links.count(), prepare,
                 "user_id string, parent_asin string, num double, den double, content double")


def _ranking(items: pa.Table, side: ItemSide, variants: list, mu: float):
    """A function that yields the best items of one block for each user and variant."""
    m, kinds, most = len(items), {v.kind for v in variants}, max(v.top_n for v in variants)
    lists, vectors = _Links(items), _matrix(items["als_factors"])
    numbers = np.asarray(items["item"])
    popularity = np.asarray(items["popularity"], dtype=np.float64)
    by_popularity = np.argsort(-popularity, kind="stable")
    if "random" in kinds:
        hashes = pd.util.hash_array(items["parent_asin"].to_numpy().astype(object))
    if "longtail" in kinds:
        factors, bias = _matrix(items["factors"]), np.asarray(items["bias"], dtype=np.float64)
        rows = np.asarray(items["rows"], dtype=np.float64)
    asins = items["parent_asin"].combine_chunks()
    del items

    def best_of(users: pa.Table) -> Iterator[pa.Table]:
        out = {name: [] for name in ("user", "variant", "rank", "item", "score", "collaborative", "content", "segment")}

        def keep(user, v, at, score, collaborative=None, content=None, segment=None):
            none = np.full(len(at), np.nan)
            row = (np.full(len(at), user), np.full(len(at), v), np.arange(1, len(at) + 1), at, score,
                   none if collaborative is None else collaborative, none if content is None else content, np.full(len(at), segment or 0))
            for column, values in zip(out.values(), row):
                column.append(values)

        if most > 0:
            step = max(1, CELLS_PER_CHUNK // m)
            for start in range(0, len(users), step):
                some = users.slice(start, step)
                names = some["user_id"].to_pylist()
                u = _matrix(some["als_factors"])
                pref = u @ vectors.T
                pm, ps = preference_moments(u, side.vbar, side.cov)
                cm, cs = content_moments(np.asarray(some["d1"]), np.asarray(some["d2"]), side.n_items, mu)
                cell_user, cell_item, ratings = _rated_by(some)
                n_rated = np.bincount(cell_user, minlength=len(some))
                hit_user, hit_at, num, den = lists.hits(cell_user, cell_item, ratings)
                hit_from = np.searchsorted(hit_user, np.arange(len(some) + 1))
                here = np.minimum(np.searchsorted(numbers, cell_item), m - 1)
                mine = numbers[here] == cell_item
                rated_user, rated_at = cell_user[mine], here[mine]
                rated_from = np.searchsorted(rated_user, np.arange(len(some) + 1))
                plain = pref.copy()  # items with neither a rating nor a hit: only their preference differs
                plain[rated_user, rated_at] = -np.inf
                if "longtail" in kinds:
                    mean = np.where(n_rated > 0, np.bincount(cell_user, ratings, len(some)) / np.maximum(n_rated, 1), NEUTRAL_RATING)
                    cf = np.clip(mu + np.asarray(some["bias"], dtype=np.float64)[:, None] + bias + _matrix(some["factors"]) @ factors.T, RATING_MIN, RATING_MAX)
                plain[hit_user, hit_at] = -np.inf
                leading = _leading(plain, most)
                for r, name in enumerate(names):
                    hit = slice(hit_from[r], hit_from[r + 1])
                    rated = rated_at[rated_from[r]:rated_from[r + 1]]
                    left = side.n_items - n_rated[r]
                    # whatever can be among the best of a ranking: hits, high preferences, the first items where all are equal, popular ones
                    room = most + len(rated) + hit.stop - hit.start
                    at = np.unique(np.concatenate([hit_at[hit], leading[r], np.arange(min(m, room)), by_popularity[:most + len(rated)]]))
                    at = np.setdiff1d(at, rated, assume_unique=True)
                    content = np.full(len(at), mu)
                    open_hit = np.isin(hit_at[hit], at, assume_unique=True)
                    content[np.searchsorted(at, hit_at[hit][open_hit])] = _content(num[hit], den[hit], mu)[open_hit]
                    for k, v in enumerate(variants):
                        n = min(v.top_n, left)
                        if n <= 0:
                            continue
                        if v.kind == "hybrid":
                            collaborative = v.alpha * ((pref[r, at] - pm[r]) / ps[r] if ps[r] >= STD_FLOOR else np.zeros(len(at)))
                            rest = (1.0 - v.alpha) * ((content - cm[r]) / cs[r] if cs[r] >= STD_FLOOR else np.zeros(len(at)))
                            best = _top(collaborative + rest, n, at)
                            keep(start + r, k, at[best], (collaborative + rest)[best], collaborative[best], rest[best])
                        elif v.kind in ("preference", "content", "popularity"):
                            score = {"preference": pref[r, at], "content": content, "popularity": popularity[at]}[v.kind]
                            best = _top(score, n, at)
                            keep(start + r, k, at[best], score[best])
                        elif v.kind == "random":
                            # a number for each user and item, however items are dealt
                            score = _uniform(hashes, _user_seed(name) ^ v.seed)
                            score[rated] = -np.inf
                            near = _leading(score[None], n)[0]
                            best = near[_top(score[near], n, near)]
                            keep(start + r, k, best, score[best])
                        elif v.kind == "longtail":
                            cb = np.full(m, mean[r])
                            cb[hit_at[hit]] = np.where(den[hit] > 0, num[hit] / np.where(den[hit] > 0, den[hit], 1.0), mean[r])
                            cb = np.round(cb, 12)  # equal ratings give equal scores, in whatever order they were summed
                            score = np.clip(v.alpha * cf[r] + (1.0 - v.alpha) * cb, RATING_MIN, RATING_MAX)
                            score[rated] = -np.inf
                            popular = rows >= v.threshold
                            for segment, member in ((1, popular), (2, ~popular)):
                                one = np.where(member, score, -np.inf)
                                near = _leading(one[None], n)[0]
                                best = near[_top(one[near], n, near)]
                                keep(start + r, k, best, score[best], cf[r, best], cb[best], segment)
                        else:
                            raise ValueError(f"unknown variant kind {v.kind!r}")
        found = {name: np.concatenate(column) if column else np.zeros(0) for name, column in out.items()}
        number = lambda name: pa.array(found[name], from_pandas=True).cast(pa.float64())  # NaN: the ranking has no such half
        label = lambda names, at: pa.array(names, pa.string()).take(pa.array(at.astype(np.int64)))
        user, item = found["user"].astype(np.int64), pa.array(found["item"].astype(np.int64))
        yield pa.table([users["user_id"].take(pa.array(user)), label([v.name for v in variants], found["variant"]),
                         pa.array(found["rank"].astype(np.int32)), asins.take(item), pa.array(found["score"].astype(np.float64)),
                         number("collaborative"), number("content"), label([None, "popular", "longtail"], found["segment"]),
                         users["rated"].combine_chunks().value_lengths().cast(pa.int64()).take(pa.array(user))], names=OUT_SCHEMA.fieldNames())
    return best_of


def _leaders(found: pa.Table, variants: list) -> pa.Table:
    """The best rows of each user, variant and segment, with their ranks among all blocks."""
    code = lambda column: np.asarray(pc.rank(found[column], tiebreaker="dense")).astype(np.int64)
    groups = [code(column) for column in ("user_id", "variant", "segment")]
    order = np.lexsort((code("parent_asin"), -np.asarray(found["score"]), *groups[::-1]))
    first = np.append(True, np.any([np.diff(group[order]) != 0 for group in groups], axis=0))[:len(order)]
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0)) + 1
    most = np.asarray(pa.array([v.top_n for v in variants]).take(pc.index_in(found["variant"].combine_chunks(), pa.array([v.name for v in variants]))))
    keep = rank <= most[order]
    at = found.schema.get_field_index("rank")
    return found.take(pa.array(order[keep])).set_column(at, "rank", pa.array(rank[keep].astype(np.int32)))


def rank_items(features: DataFrame, side: ItemSide, variants: list, mu: float) -> DataFrame:
    """Top-n items per user for each variant, excluding the user's history.

    Returns OUT_SCHEMA rows; ``rank`` is 1..n by score descending with ties
    by item id ascending. For 'longtail' variants, rows carry a segment and
    per-segment ranks; ``longtail_mix`` assembles the quotas.
    """
    if not side.n_items:
        return features.sparkSession.createDataFrame([], OUT_SCHEMA)
    moments = ItemSide(side.n_items, side.n_users, side.vbar, side.cov)
    unused = [] if any(v.kind == "longtail" for v in variants) else ["factors", "bias"]
    return _meet(features.drop(*unused), side.items.drop(*unused), side.n_users, side.n_items,
                 lambda items: _ranking(items, moments, variants, mu), OUT_SCHEMA, lambda found: _leaders(found, variants))


def popularity_of_items(history: DataFrame, model: ModelBundle) -> DataFrame:
    """Users with a positive summed rating per model item (0 for unrated items)."""
    pos = history.where(F.col("value") > 0).groupBy("parent_asin").agg(F.count(F.lit(1)).alias("popularity"))
    return (model.items.select("parent_asin").join(pos, "parent_asin", "left")
            .select("parent_asin", F.coalesce("popularity", F.lit(0)).cast("bigint").alias("popularity")))


def dot(a: str, b: str):
    """Dot product of two equal-length array columns, evaluated in the JVM."""
    return F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def clip_rating(c):
    return F.least(F.greatest(c, F.lit(RATING_MIN)), F.lit(RATING_MAX))

