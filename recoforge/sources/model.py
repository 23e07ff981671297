"""Stored model bundle: user and item tables, neighbour lists and scalars.

A bundle is a folder of parquet tables:
  model_users      user_id, factors, als_factors, bias
  model_items      parent_asin, factors, als_factors, bias
  item_neighbours  parent_asin, neighbour_asin, sim
  model_info       one row: format_version, global_mean, alpha, n_factors, sigma, trained_at
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.sources.tables import read_table

FORMAT_VERSION = 3


@dataclass
class ModelBundle:
    users: DataFrame
    items: DataFrame
    neighbours: DataFrame
    info: DataFrame

    def scalars(self) -> dict:
        """The one-row model_info table as a dict (a bounded, single-row read)."""
        rows = self.info.limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"model_info must hold exactly one row, found {len(rows)}")
        return rows[0].asDict()


def read_model(spark: SparkSession, data_dir: str) -> ModelBundle:
    return ModelBundle(
        users=read_table(spark, data_dir, "model_users"),
        items=read_table(spark, data_dir, "model_items"),
        neighbours=read_table(spark, data_dir, "item_neighbours").select(
            "parent_asin", "neighbour_asin", F.col("sim").cast("float").alias("sim")),
        info=read_table(spark, data_dir, "model_info"),
    )


def integrity_checks(m: ModelBundle) -> DataFrame:
    """Every invariant of a bundle as one row: check, got, expected, ok."""
    info = m.info.agg(F.count(F.lit(1)).alias("info_rows"), F.first("n_factors").alias("k"),
                      F.first("alpha").alias("alpha"), F.first("format_version").alias("version"))
    k = F.col("k")
    users = m.users.join(F.broadcast(info.select("k")), how="cross").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("distinct"),
        F.count(F.when((F.size("factors") == k) & (F.size("als_factors") == k), 1)).alias("width_ok"))
    items = m.items.join(F.broadcast(info.select("k")), how="cross").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("parent_asin").alias("distinct"),
        F.count(F.when((F.size("factors") == k) & (F.size("als_factors") == k), 1)).alias("width_ok"))
    ids = m.items.select("parent_asin")
    nb = m.neighbours
    known = (nb.join(ids, "parent_asin", "left_semi")
             .join(ids.withColumnRenamed("parent_asin", "neighbour_asin"), "neighbour_asin", "left_semi"))
    nb_stats = nb.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(F.col("parent_asin") == F.col("neighbour_asin"), 1)).alias("self"))
    known_n = known.agg(F.count(F.lit(1)).alias("known"))
    u, i = users.alias("u"), items.alias("i")
    all_ = (u.join(i, how="cross").join(nb_stats.alias("n"), how="cross").join(known_n, how="cross")
            .join(info, how="cross"))
    checks = [
        ("user ids unique", F.col("u.distinct"), F.col("u.rows")),
        ("item ids unique", F.col("i.distinct"), F.col("i.rows")),
        ("user factor width", F.col("u.width_ok"), F.col("u.rows")),
        ("item factor width", F.col("i.width_ok"), F.col("i.rows")),
        ("neighbour items known", F.col("known"), F.col("n.rows")),
        ("no self neighbour", F.col("n.self"), F.lit(0)),
        ("alpha in range", F.when((F.col("alpha") >= 0) & (F.col("alpha") <= 1), 1).otherwise(0), F.lit(1)),
        ("format version", F.col("version"), F.lit(FORMAT_VERSION)),
        ("one info row", F.col("info_rows"), F.lit(1)),
    ]
    rows = all_.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), got.cast("bigint").alias("got"), exp.cast("bigint").alias("expected"))
        for name, got, exp in checks])).alias("c"))
    return rows.select("c.check", "c.got", "c.expected",
                       F.coalesce(F.col("c.got") == F.col("c.expected"), F.lit(False)).alias("ok"))


class ModelIntegrityError(RuntimeError):
    """A stored bundle failed one or more invariants."""


def read_valid_model(spark: SparkSession, data_dir: str) -> ModelBundle:
    """The stored bundle, for serving. One with failed checks is refused, naming all of them at once."""
    bundle = read_model(spark, data_dir)
    failed = [r for r in integrity_checks(bundle).collect() if not r["ok"]]
    if failed:
        raise ModelIntegrityError("; ".join(f"{r['check']}: got {r['got']}, expected {r['expected']}" for r in failed))
    return bundle
