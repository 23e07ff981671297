"""Catalogue jobs: cleaning, categories, search, sorting, paging, product pages, baskets.

Every public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame; nothing is collected except one-row existence lookups
that decide what a response looks like.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoforge.functions import catalog_columns as cc
from recoforge.functions.unicode_folding import slugify as slug_expr
from recoforge.operators import catalog as cat
from recoforge.operators.ranking import global_row_number, materialize, top_k_per_group
from recoforge.sources import metadata as meta
from recoforge.sources.model import read_valid_model
from recoforge.sources.tables import read_cart_lines, read_meta_lines

# ---------------------------------------------------------------- building blocks


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return meta.parse_lines(read_meta_lines(spark, data_dir))


def catalog_with_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records plus the line_no of the winning metadata line."""
    return cat.clean_records(meta.winning_records(parsed_lines(spark, data_dir)))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_with_line(spark, data_dir).select(*cat.CATALOG_COLUMNS)


# ---------------------------------------------------------------- metadata


def meta_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First usable metadata line of each product, in file order."""
    return meta.first_usable_lines(parsed_lines(spark, data_dir))


def meta_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: every skipped metadata line with the reason it was skipped."""
    return meta.rejected_lines(parsed_lines(spark, data_dir))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned catalogue record per product with a usable metadata line."""
    return load_catalog(spark, data_dir)


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    winners = meta.winning_records(parsed_lines(spark, data_dir))
    return winners.select("parent_asin", cc.clean_price("rec").alias("price"))


def first_image(spark: SparkSession, data_dir: str) -> DataFrame:
    winners = meta.winning_records(parsed_lines(spark, data_dir))
    return winners.select("parent_asin", cc.first_image("rec").alias("image"))


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    winners = meta.winning_records(parsed_lines(spark, data_dir))
    return winners.select("parent_asin", cc.product_text("rec").alias("text"))


def browse_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_catalog(spark, data_dir)
    return c.select("id", cc.browse_bucket(F.col("categories"), F.col("main_category")).alias("bucket"))


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug of every category name the catalogue uses (buckets, main categories, 'Other')."""
    c = load_catalog(spark, data_dir)
    names = (c.select(cc.browse_bucket(F.col("categories"), F.col("main_category")).alias("name"))
             .union(c.select(F.col("main_category").alias("name")))
             .union(spark.range(1).select(F.lit(cc.FALLBACK_BUCKET).alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", slug_expr(F.col("name")).alias("slug"))


def clean_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_catalog(spark, data_dir)
    return c.select("id", cc.clean_brand(F.col("store")).alias("brand"))


def short_title(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_catalog(spark, data_dir)
    return c.select("id", cc.short_title(F.col("title")).alias("short_title"))


# ---------------------------------------------------------------- categories


def fold_buckets(spark: SparkSession, data_dir: str, min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    return cat.buckets(load_catalog(spark, data_dir), min_bucket)


def categories(spark: SparkSession, data_dir: str, min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    return cat.category_index(cat.buckets(load_catalog(spark, data_dir), min_bucket))


def category_share(spark: SparkSession, data_dir: str, min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    idx = categories(spark, data_dir, min_bucket)
    total = idx.agg(F.sum("count").cast("bigint").alias("total"))
    # Decimal arithmetic rounds halves away from zero exactly.
    share = F.round((F.col("count").cast("decimal(38,0)") * 100) / F.col("total").cast("decimal(38,0)"), 1)
    return (idx.join(F.broadcast(total), how="cross")
            .select("slug", "count", "total", share.cast("double").alias("share")))


def _catalog_positions(spark: SparkSession, data_dir: str, min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    """Catalogue with pos and folded slug/bucket."""
    c = cat.with_pos(load_catalog(spark, data_dir))
    return c.join(cat.buckets(c, min_bucket).select("id", "bucket", "slug"), "id")


def _warn_if_unknown(folded: DataFrame, slug: str) -> None:
    """Report a slug that no record has."""
    if folded.where(F.col("slug") == slug).isEmpty():
        logging.getLogger(__name__).warning("category %r not found", slug)


def browse_category(spark: SparkSession, data_dir: str, slug: str = "computers-accessories",
                    min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    """Records of one browse category by slug.

    An unknown slug gives no rows and a warning; ``category_exists`` has the
    same answer as a table.
    """
    c = materialize(_catalog_positions(spark, data_dir, min_bucket).select("id", "title", "price", "pos", "slug"))
    _warn_if_unknown(c, slug)
    return c.where(F.col("slug") == slug).select("id", "title", "price", "pos")


def category_exists(spark: SparkSession, data_dir: str, slug: str,
                    min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    """One-row side result: found = whether any record carries the slug."""
    folded = cat.buckets(load_catalog(spark, data_dir), min_bucket)
    return folded.agg(F.max(F.col("slug") == slug).alias("found")).select(
        F.coalesce("found", F.lit(False)).alias("found"))


# ---------------------------------------------------------------- search and sort


def _matches(c: DataFrame, q: str | None, slug: str | None) -> DataFrame:
    out = c.where(cat.match_all_terms(cat.haystack(F.col("title"), F.col("store")), cat.search_terms(q)))
    if slug is not None:
        out = out.where(F.col("slug") == slug)
    return out


def search_terms(spark: SparkSession, data_dir: str, q: str = "usb cable") -> DataFrame:
    c = cat.with_pos(load_catalog(spark, data_dir))
    return _matches(c, q, None).select("id", "pos")


def search_in_category(spark: SparkSession, data_dir: str, q: str = "wireless",
                       slug: str = "headphones-earbuds-accessories",
                       min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    c = _catalog_positions(spark, data_dir, min_bucket)
    return _matches(c, q, slug).select("id", "pos")


SUGGEST_ROWS = 6


def search_suggest(spark: SparkSession, data_dir: str, q: str = "charger") -> DataFrame:
    """Six most popular matches and the true match count; a query shorter than
    two characters after trimming gives no rows."""
    c = cat.with_pos(load_catalog(spark, data_dir))
    q = (q or "").strip()
    if len(q) < 2:
        c = c.where(F.lit(False))
    m = _matches(c, q, None).select("id", "title", "rating_number", "pos")
    order = [F.coalesce(F.col("rating_number"), F.lit(0)).desc(), F.col("pos").asc()]
    # A distributed top-6 (TakeOrderedAndProject); only six rows are then numbered.
    top = m.orderBy(*order).limit(SUGGEST_ROWS)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy().orderBy(*order)).cast("int"))
    total = m.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    return top.join(F.broadcast(total), how="cross").select("id", "title", "rank", "total")


def catalog_sort_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every record under each storefront sort order."""
    c = materialize(cat.with_pos(load_catalog(spark, data_dir)).select(
        "id", "pos", "rating_number", "average_rating", "price", "title"))
    out = c.select("id", "pos")
    for sort in cat.SORT_ORDERS:
        col = "pos_" + sort.replace("-", "_")
        out = out.join(global_row_number(c, cat.sort_keys(sort), col).select("id", col), "id")
    return out.select("id", "pos", "pos_popular", "pos_rating", "pos_price_asc", "pos_price_desc", "pos_title")


#: Pages that end within so many rows come from a top-k; later ones need the whole order.
TOP_ROWS = 10_000


def catalog_page(spark: SparkSession, data_dir: str, q: str = "", slug: str | None = None,
                 sort: str = "popular", page: int = 1, per_page: int = cat.DEFAULT_PER_PAGE,
                 min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    """One page of the listing with the full match total and page count."""
    if sort not in cat.SORT_ORDERS:
        raise ValueError(f"unknown sort order {sort!r}; expected one of {', '.join(cat.SORT_ORDERS)}")
    if not 1 <= per_page <= cat.MAX_PER_PAGE:
        raise ValueError(f"per_page must be within 1..{cat.MAX_PER_PAGE}")
    if page < 1:
        raise ValueError("page must be >= 1")
    c = load_catalog(spark, data_dir)
    if slug is not None:
        folded = cat.buckets(c, min_bucket)
        _warn_if_unknown(folded, slug)
        c = c.join(folded.select("id", "slug"), "id")
    m = _matches(c, q, slug).select("id", "title", "price", "rating_number", "average_rating")
    total = m.count()
    pages = -(-total // per_page)
    page = min(page, max(pages, 1))
    keys = cat.sort_keys(sort, "id")
    if page * per_page <= TOP_ROWS:
        # a distributed top-k; only its rows are numbered in one task
        ranked = m.orderBy(*keys).limit(page * per_page)
        ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("bigint"))
    else:
        ranked = global_row_number(m, keys, "rank")
    return ranked.where(F.col("rank").between((page - 1) * per_page + 1, page * per_page)).select(
        "id", "title", "price", "rank", F.lit(total).cast("bigint").alias("total"),
        F.lit(pages).cast("bigint").alias("pages"), F.lit(page).cast("bigint").alias("page"))


# ---------------------------------------------------------------- product page

SIMILAR_DEFAULT = 8
SIMILAR_MAX = 24


def product_detail(spark: SparkSession, data_dir: str, id: str | None = None,
                   similar: int = SIMILAR_DEFAULT, min_bucket: int = cat.MIN_BUCKET) -> DataFrame:
    """Product page rows: the record (rank 0) and its nearest stored neighbours; none, and a warning, if it is unknown."""
    if not 0 <= similar <= SIMILAR_MAX:
        raise ValueError(f"similar must be within 0..{SIMILAR_MAX}")
    c = load_catalog(spark, data_dir)
    folded = cat.buckets(c, min_bucket).select("id", "bucket")
    if id is None:
        first = c.agg(F.min("id")).collect()[0][0]
        id = first
    if c.where(F.col("id") == id).isEmpty():
        logging.getLogger(__name__).warning("product %r not found", id)
    rec = c.where(F.col("id") == id).join(folded, "id")
    product = rec.select(
        F.lit("product").alias("kind"), F.lit(0).alias("rank"), "id", "title", "price", "bucket",
        F.filter("categories", lambda x: (x != "") & (x != cc.ROOT_CATEGORY) & (x != F.col("bucket")))
        .alias("path"),
        F.lit(None).cast("double").alias("score"))
    if similar == 0:
        return product
    model = read_valid_model(spark, data_dir)
    known = model.items.where(F.col("parent_asin") == id).select("parent_asin")
    nb = (model.neighbours.where((F.col("parent_asin") == id) & (F.col("neighbour_asin") != id))
          .join(known, "parent_asin", "left_semi")
          .join(rec.select("id"), F.col("parent_asin") == F.col("id"), "left_semi"))
    top = top_k_per_group(nb, ["parent_asin"], [F.col("sim").desc(), F.col("neighbour_asin").asc()], similar)
    sim_rows = (top.join(c.select("id", "title", "price"), top.neighbour_asin == c.id, "left")
                .join(folded.withColumnRenamed("id", "nid"), F.col("neighbour_asin") == F.col("nid"), "left")
                .select(F.lit("similar").alias("kind"), "rank", F.col("neighbour_asin").alias("id"),
                        F.coalesce(F.col("title"), F.col("neighbour_asin")).alias("title"), "price", "bucket",
                        F.lit(None).cast("array<string>").alias("path"),
                        F.round(F.col("sim").cast("double"), 4).alias("score")))
    return product.unionByName(sim_rows)


# ---------------------------------------------------------------- baskets

# A storefront line never grows past this quantity through repeated adds.
MAX_LINE_QTY = 99


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart totals per basket after merging repeated products.

    Within a basket the first line of a product fixes its price and starting
    quantity; each later add sets qty = min(qty + added, 99), so a single line
    keeps its quantity even above 99. For non-negative adds that recurrence
    equals min(first + sum(later), 99), which plain aggregates compute with
    map-side combining; a (basket, product) whose later adds include a
    negative quantity is folded line by line instead.
    """
    lines = read_cart_lines(spark, data_dir).dropDuplicates(["basket_id", "line_no"])
    first = F.min_by(F.struct("qty", "price"), "line_no")
    per_item = lines.groupBy("basket_id", "parent_asin").agg(
        first.alias("first"), F.count(F.lit(1)).alias("n"),
        F.sum("qty").alias("sum_qty"), F.min("qty").alias("min_qty"))
    q0 = F.col("first.qty").cast("bigint")
    closed = F.when(F.col("n") == 1, q0).otherwise(
        F.least(F.col("sum_qty").cast("bigint"), F.lit(MAX_LINE_QTY).cast("bigint")))
    regular = per_item.where(F.col("min_qty") >= 0).select(
        "basket_id", closed.alias("qty"), F.col("first.price").alias("price"))
    odd_keys = per_item.where(F.col("min_qty") < 0).select("basket_id", "parent_asin")
    odd = (lines.join(odd_keys, ["basket_id", "parent_asin"], "left_semi")
           .groupBy("basket_id", "parent_asin")
           .agg(F.sort_array(F.collect_list(F.struct("line_no", "qty", "price"))).alias("adds")))
    fold = F.aggregate(
        F.slice("adds", 2, 1 << 30), F.col("adds")[0]["qty"].cast("bigint"),
        lambda acc, x: F.least(acc + x["qty"], F.lit(MAX_LINE_QTY).cast("bigint")))
    folded = odd.select("basket_id", fold.alias("qty"), F.col("adds")[0]["price"].alias("price"))
    merged = regular.unionByName(folded)
    return merged.groupBy("basket_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("count"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("price") * F.col("qty"))), F.lit(0.0))
        .alias("subtotal"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("qty"))), F.lit(0)).cast("bigint")
        .alias("unpriced"))
