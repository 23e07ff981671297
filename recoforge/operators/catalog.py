"""Catalogue operators: cleaned records, browse buckets, folding, search, sorts, pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoforge.functions import catalog_columns as cc
from recoforge.functions.unicode_folding import slugify
from recoforge.operators.ranking import global_row_number

MIN_BUCKET = 200
SORT_ORDERS = ("popular", "rating", "price-asc", "price-desc", "title")
DEFAULT_PER_PAGE = 24
MAX_PER_PAGE = 96

CATALOG_COLUMNS = ("id", "title", "price", "image", "store", "main_category", "categories",
                   "average_rating", "rating_number", "text")


def clean_records(winners: DataFrame) -> DataFrame:
    """Cleaned catalogue record (plus line_no) from each product's winning record."""
    return winners.select(
        F.col("parent_asin").alias("id"),
        "line_no",
        cc.clean_title("rec").alias("title"),
        cc.clean_price("rec").alias("price"),
        cc.first_image("rec").alias("image"),
        cc.clean_store("rec").alias("store"),
        cc.scalar_field("rec", "main_category", "string").alias("main_category"),
        cc.clean_categories("rec").alias("categories"),
        cc.scalar_field("rec", "average_rating", "double").alias("average_rating"),
        cc.scalar_field("rec", "rating_number", "bigint").alias("rating_number"),
        cc.product_text("rec").alias("text"),
    )


def with_pos(catalog: DataFrame) -> DataFrame:
    """Add ``pos``: 1-based rank of the record in the catalogue ordered by id."""
    return catalog.join(global_row_number(catalog.select("id"), [F.col("id").asc()], "pos"), "id")


def buckets(catalog: DataFrame, min_bucket: int = MIN_BUCKET) -> DataFrame:
    """Fold small browse categories: (id, primary, bucket, slug) per record.

    A category keeps its records when it holds at least ``min_bucket``
    records; otherwise a record moves to its main_category when that name is
    itself a large enough category, else to 'Other'. Records move, never drop.
    """
    primary = catalog.select("id", "main_category",
                             cc.browse_bucket(F.col("categories"), F.col("main_category")).alias("primary"))
    sizes = primary.groupBy("primary").agg(F.count(F.lit(1)).alias("size"))
    big = sizes.where(F.col("size") >= min_bucket).select(F.col("primary").alias("big_name"))
    # The set of kept names is bounded by catalogue size / min_bucket.
    big_b = F.broadcast(big)
    with_primary = primary.join(big_b.withColumnRenamed("big_name", "p_ok"),
                                F.col("primary") == F.col("p_ok"), "left")
    with_main = with_primary.join(big_b.withColumnRenamed("big_name", "m_ok"),
                                  F.col("main_category") == F.col("m_ok"), "left")
    bucket = (F.when(F.col("p_ok").isNotNull(), F.col("primary"))
              .when(F.col("m_ok").isNotNull() & (F.col("main_category") != ""), F.col("main_category"))
              .otherwise(F.lit(cc.FALLBACK_BUCKET)))
    assigned = with_main.select("id", "primary", bucket.alias("bucket"))
    names = assigned.select("bucket").distinct()
    slugs = names.select("bucket", slugify(F.col("bucket")).alias("slug"))
    return assigned.join(F.broadcast(slugs), "bucket").select("id", "primary", "bucket", "slug")


def category_index(folded: DataFrame) -> DataFrame:
    """One row per slug: display name (bucket of the smallest id), count, first id, rank."""
    per_slug = folded.groupBy("slug").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct("id", "bucket")).alias("first"))
    ranked = per_slug.select(
        "slug", F.col("first.bucket").alias("name"), "count", F.col("first.id").alias("first_id"))
    # The category list is small (catalogue size / min_bucket + 1 entries).
    w = Window.orderBy(F.col("count").desc(), F.col("first_id").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def search_terms(q: str | None) -> list[str]:
    """Query words: lower-cased pieces between white space; none for a missing query."""
    return q.lower().split() if q else []


def haystack(title: Column, store: Column) -> Column:
    return F.lower(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(store, F.lit(""))))


def match_all_terms(hay: Column, terms: list[str]) -> Column:
    """True when every term is a substring of the haystack (no wildcards)."""
    cond = F.lit(True)
    for t in dict.fromkeys(terms):
        cond = cond & (F.instr(hay, F.lit(t)) > 0)
    return cond


def sort_keys(sort: str, last: str = "pos") -> list[Column]:
    """Order columns for a storefront sort; ties fall back to ``last`` (pos, or id, which gives the same order)."""
    pop = F.coalesce(F.col("rating_number"), F.lit(0))
    if sort == "popular":
        keys = [pop.desc()]
    elif sort == "rating":
        keys = [F.coalesce(F.col("average_rating"), F.lit(0.0)).desc(), pop.desc()]
    elif sort == "price-asc":
        keys = [F.col("price").asc_nulls_last()]
    elif sort == "price-desc":
        keys = [F.col("price").desc_nulls_last()]
    elif sort == "title":
        keys = [F.lower(F.coalesce(F.col("title"), F.lit(""))).asc()]
    else:
        raise ValueError(f"unknown sort order {sort!r}; expected one of {', '.join(SORT_ORDERS)}")
    return keys + [F.col(last).asc()]
