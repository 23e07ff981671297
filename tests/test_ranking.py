"""Global positions, catalogue pages and evaluation rows on made-up tables."""

import json

import pytest
from pyspark.sql import functions as F

from recoforge.operators.ranking import global_row_number
from recoforge.plans import catalog, model


def test_every_row_gets_one_position(spark):
    """Wide rows make partitions large, and adaptive execution then merges those of other stages differently."""
    n = 60_000
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("key"), F.repeat(F.sha2(F.col("id").cast("string"), 512), 8).alias("wide"))
    found = global_row_number(rows, [F.col("key").asc()])
    ok = found.agg(F.count("*").alias("n"), F.min(F.col("rank") == F.col("key") + 1).alias("right")).first()
    assert (ok["n"], ok["right"]) == (n, True)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A made-up catalogue of 60 products."""
    folder = str(tmp_path_factory.mktemp("shop"))
    lines = [(i, json.dumps({"parent_asin": f"P{i:02d}", "title": f"Cable {i}" if i % 2 else f"Lamp {i}", "rating_number": i % 7,
                             "price": 60 - i if i % 5 else None, "categories": ["Electronics", "Home" if i % 3 else "Office"]}))
             for i in range(60)]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{folder}/meta_lines.parquet")
    return folder


def test_pages_cover_every_match_once(spark, shop, monkeypatch):
    want = sorted((i for i in range(60) if i % 2), key=lambda i: (-(i % 7), i))
    for limit in (catalog.TOP_ROWS, 1):  # by top-k, and by the whole order
        monkeypatch.setattr(catalog, "TOP_ROWS", limit)
        seen = []
        for page in (1, 2, 3):
            rows = sorted(catalog.catalog_page(spark, shop, q="CABLE", page=page, per_page=12).collect(), key=lambda r: r["rank"])
            assert {(r.total, r.pages, r.page) for r in rows} == {(30, 3, page)}
            seen += [(r["rank"], int(r.id[1:])) for r in rows]
        assert seen == list(enumerate(want, 1))
    assert {r.page for r in catalog.catalog_page(spark, shop, page=99).collect()} == {3}


def test_unknown_category_is_reported(spark, shop, caplog):
    assert catalog.catalog_page(spark, shop, slug="nowhere").count() == 0
    assert "'nowhere' not found" in caplog.text
    assert catalog.catalog_page(spark, shop, slug="office", min_bucket=5).first().total == 20


def test_sort_ranks_are_permutations(spark, shop):
    rows = catalog.catalog_sort_ranks(spark, shop).collect()
    for column in rows[0].asDict().keys() - {"id"}:
        assert sorted(r[column] for r in rows) == list(range(1, 61))


def test_metrics_have_a_row_for_each_variant(spark):
    picks = spark.createDataFrame([("u", "a", 1, "x"), ("u", "b", 2, "x"), ("v", "b", 2, "y")],
                                  "user_id string, parent_asin string, rank int, variant string")
    truth = spark.createDataFrame([("u", "b"), ("v", "a")], "user_id string, parent_asin string")
    users = truth.select("user_id")
    found = {r.variant: r for r in model._metrics(picks, truth, users, 10, ["x", "y"]).collect()}
    assert (found["x"].users_evaluated, found["x"].hit_rate_at_k, found["y"].hit_rate_at_k) == (2, 0.5, 0.0)
    none = model._metrics(picks, truth.limit(0), users.limit(0), 10, ["x", "y"]).collect()
    assert sorted((r.variant, r.users_evaluated, r.hit_rate_at_k) for r in none) == [("x", 0, 0.0), ("y", 0, 0.0)]
