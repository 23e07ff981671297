"""Interaction-set operators: sampling, k-core, matrix cells, biases, splits."""

from __future__ import annotations

import hashlib
import logging

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from recoforge.operators.ranking import top_k_per_group
from recoforge.session import checkpoint_root

log = logging.getLogger(__name__)

KEYS = ["user_id", "parent_asin"]
RATING_COLUMNS = ["user_id", "parent_asin", "rating", "timestamp"]

# Buckets of the stable user hash: a user is kept when bucket < rate * buckets.
HASH_BUCKETS = 1_000_000
# Damping added to the count in the user and item bias denominators.
BIAS_DAMPING = 10.0


class EmptyCoreError(RuntimeError):
    """A k-core pass removed every remaining row."""


# ---------------------------------------------------------------- filters


def drop_null_keys(ratings: DataFrame, with_rating: bool = True) -> DataFrame:
    """Rows with a user, a product (and, by default, a rating); empty strings are values."""
    cond = F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull()
    if with_rating:
        cond = cond & F.col("rating").isNotNull()
    return ratings.where(cond)


def _hash_bucket_one(uid: str) -> int:
    digest = hashlib.blake2b(uid.encode("utf-8"), digest_size=8).digest()
    return int.from_bytes(digest, "big") % HASH_BUCKETS


@pandas_udf(T.LongType())
def user_hash_bucket(user_ids: pd.Series) -> pd.Series:
    """Stable bucket in [0, 1e6) of each user id: 8-byte BLAKE2b, big-endian, mod 1e6.

    Spark has no BLAKE2b, so this is an Arrow-batched helper; ids repeat within
    a batch, so each distinct id is hashed once per batch.
    """
    uniq = user_ids.dropna().unique()
    buckets = {u: _hash_bucket_one(u) for u in uniq}
    return user_ids.map(buckets).astype("Int64")


def sample_users(ratings: DataFrame, rate: float) -> DataFrame:
    """Keep every row of the users whose stable hash bucket falls below rate * 1e6.

    The choice of a user depends only on its id, so it is the same on every
    run and machine, and a lower rate keeps a subset of a higher rate's users.
    No shuffle: the hash is computed row by row.
    """
    threshold = float(rate) * HASH_BUCKETS
    rows = ratings.where(F.col("user_id").isNotNull())
    if threshold <= 0:
        return rows.where(F.lit(False))
    return rows.where(user_hash_bucket(F.col("user_id")).cast("double") < F.lit(threshold))


# ---------------------------------------------------------------- k-core


def kcore(rows: DataFrame, min_user: int = 5, min_item: int = 5, max_passes: int = 20) -> DataFrame:
    """Iterative k-core over rows (copies count).

    Each pass drops rows of products with fewer than ``min_item`` rows, then
    rows of users with fewer than ``min_user`` remaining rows, until a pass
    removes nothing. The loop runs on the (user, product, multiplicity) cell
    table, which is never larger than the rows, and each pass is checkpointed
    to the shared checkpoint folder so lineage stays one pass long. A row
    survives exactly when its user and its product survive, so the result is
    the input rows semi-joined with the surviving cells.
    """
    checkpoint_root(rows.sparkSession)
    cells = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True)
    total = _weight(cells)
    converged = False
    for p in range(1, max_passes + 1):
        before = total
        items = (cells.groupBy("parent_asin").agg(F.sum("w").alias("n"))
                 .where(F.col("n") >= min_item).select("parent_asin"))
        cells = cells.join(items, "parent_asin", "left_semi")
        users = (cells.groupBy("user_id").agg(F.sum("w").alias("n"))
                 .where(F.col("n") >= min_user).select("user_id"))
        cells = cells.join(users, "user_id", "left_semi").checkpoint(eager=True)
        total = _weight(cells)
        log.info("k-core pass %d: %d -> %d rows", p, before, total)
        if total == before:
            converged = True
            break
        if total == 0:
            raise EmptyCoreError(
                f"k-core (min_user={min_user}, min_item={min_item}) removed every row in pass {p}")
    if not converged:
        log.warning("k-core did not converge in %d passes; returning the rows left", max_passes)
    return rows.join(cells.select(*KEYS), KEYS, "left_semi")


def _weight(cells: DataFrame) -> int:
    return int(cells.agg(F.coalesce(F.sum("w"), F.lit(0))).collect()[0][0])


def single_pass_filter(rows: DataFrame, min_user: int = 5, min_item: int = 5) -> DataFrame:
    """Keep rows whose user and product counts, both taken before filtering, pass."""
    users = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_user)
    items = rows.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_item)
    return (rows.join(users.select("user_id"), "user_id", "left_semi")
            .join(items.select("parent_asin"), "parent_asin", "left_semi"))


# ---------------------------------------------------------------- matrix and biases


def cells(rows: DataFrame) -> DataFrame:
    """One cell per (user, product): rating = sum of its rows' ratings, n = rows."""
    return rows.groupBy(*KEYS).agg(
        F.sum(F.col("rating").cast("double")).alias("rating"), F.count(F.lit(1)).alias("n"))


def global_mean(cell_table: DataFrame) -> DataFrame:
    """One row: cells, users, items and global_mean = sum of values / cells."""
    return cell_table.agg(
        F.count(F.lit(1)).alias("cells"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("parent_asin").alias("items"),
        (F.sum("rating") / F.count(F.lit(1))).alias("global_mean"))


def _with_mu(df: DataFrame, cell_table: DataFrame) -> DataFrame:
    mu = cell_table.agg((F.sum("rating") / F.count(F.lit(1))).alias("mu"))
    return df.join(F.broadcast(mu), how="cross")


def user_biases(cell_table: DataFrame) -> DataFrame:
    """Damped user bias: (sum of the user's values - mu * n) / (n + 10)."""
    per_user = cell_table.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return _with_mu(per_user, cell_table).select(
        "user_id", "n", ((F.col("s") - F.col("mu") * F.col("n")) / (F.col("n") + BIAS_DAMPING)).alias("bias"))


def item_biases(cell_table: DataFrame, user_bias: DataFrame | None = None) -> DataFrame:
    """Damped item bias after removing the biases of the users who rated it."""
    if user_bias is None:
        user_bias = user_biases(cell_table)
    joined = cell_table.join(user_bias.select("user_id", F.col("bias").alias("bu")), "user_id")
    per_item = joined.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.sum("bu").alias("sbu"))
    return _with_mu(per_item, cell_table).select(
        "parent_asin", "n",
        ((F.col("s") - F.col("mu") * F.col("n") - F.col("sbu")) / (F.col("n") + BIAS_DAMPING)).alias("bias"))


def residuals(cell_table: DataFrame) -> DataFrame:
    """value - mu - b_u - b_i on every observed cell."""
    bu = user_biases(cell_table)
    bi = item_biases(cell_table, bu)
    joined = (cell_table.join(bu.select("user_id", F.col("bias").alias("bu")), "user_id")
              .join(bi.select("parent_asin", F.col("bias").alias("bi")), "parent_asin"))
    return _with_mu(joined, cell_table).select(
        "user_id", "parent_asin", F.col("rating").alias("value"),
        (F.col("rating") - F.col("mu") - F.col("bu") - F.col("bi")).alias("residual"))


def undamped_residuals(cell_table: DataFrame) -> DataFrame:
    """value - mu - b_u - b_i on every observed cell, where biases are plain means of cells minus their global mean."""
    mean = lambda key, name: cell_table.groupBy(key).agg(F.avg("rating").alias(name))
    joined = cell_table.join(mean("user_id", "mean_u"), "user_id").join(mean("parent_asin", "mean_i"), "parent_asin")
    return _with_mu(joined, cell_table).select(
        "user_id", "parent_asin", F.col("rating").alias("value"),
        (F.col("rating") + F.col("mu") - F.col("mean_u") - F.col("mean_i")).alias("residual"))


# ---------------------------------------------------------------- splits


def leave_last_out(history: DataFrame) -> DataFrame:
    """Tag each user's last row 'test', second-to-last 'valid', the rest 'train'.

    Order: timestamp, then parent_asin, then rating, all descending. The two
    newest rows per user come from a group-limited window (only two rows per
    user and partition are shuffled, however long a history is); the train
    rows are the multiset difference, so repeated identical rows stay exact.
    """
    order = [F.col("timestamp").desc(), F.col("parent_asin").desc(), F.col("rating").desc()]
    last_two = top_k_per_group(history.select(*RATING_COLUMNS), ["user_id"], order, 2, "_r")
    held = last_two.select(*RATING_COLUMNS, F.when(F.col("_r") == 1, "test").otherwise("valid").alias("split"))
    train = history.select(*RATING_COLUMNS).exceptAll(last_two.select(*RATING_COLUMNS))
    return held.unionByName(train.withColumn("split", F.lit("train")))


def row_key(seed: int, cols: list[str]) -> Column:
    """A seeded pseudo-random 64-bit key per row from its values."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
