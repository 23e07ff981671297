"""Jobs on made-up reviews: rating files, product texts and separate groups of shoppers."""

import pytest

from recoforge.operators.components import connected_components
from recoforge.operators.interactions import EmptyCoreError
from recoforge.plans import dataset, text
from recoforge.sources.tables import read_ratings

SCHEMA = "review_no long, user_id string, parent_asin string, rating float, title string, text string, timestamp long"


def test_last_two_ratings_are_held_out_of_the_core(spark, tmp_path):
    rows = [(u, p, float(1 + (u * p) % 5), 1000 + p // 2) for u in range(6) for p in range(6)]
    rows += [(0, 5, 1.0, 1002), (7, 0, 5.0, 1), (8, None, 5.0, 1), (0, 9, 2.0, 9999)]  # ties, too few rows, no key
    table = [(i, f"u{u}", None if p is None else f"p{p}", r, "t", "x", t) for i, (u, p, r, t) in enumerate(rows)]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/reviews.parquet")
    found = [tuple(r) for r in dataset.build_rating_files(spark, str(tmp_path), str(tmp_path / "out")).collect()]
    core = sorted((f"u{u}", f"p{p}", r, t) for u, p, r, t in rows[:37])
    assert sorted(r[:4] for r in found) == core
    for user in {r[0] for r in core}:
        newest = sorted((r for r in core if r[0] == user), key=lambda r: (r[3], r[1], r[2]), reverse=True)
        assert [r[:4] for split in ("test", "valid") for r in found if r[0] == user and r[4] == split] == newest[:2]
    assert read_ratings(spark, str(tmp_path / "out"), "test").count() == 6
    spark.createDataFrame(table[-3:], SCHEMA).write.parquet(f"{tmp_path}/few/reviews.parquet")
    with pytest.raises(EmptyCoreError):
        dataset.build_rating_files(spark, f"{tmp_path}/few")


def test_texts_of_a_product_follow_its_latest_title(spark, tmp_path):
    rows = [(2, "u", "a", 1.0, "New", "second", 20), (1, "v", "a", 1.0, "Old", "first", 10), (3, "v", "a", 1.0, " ", "", 30),
            (4, "v", "b", 1.0, None, None, 5), (5, "v", None, 1.0, "x", "y", 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/reviews.parquet")
    assert {r.parent_asin: r.text for r in text.item_text_concat(spark, str(tmp_path)).collect()} == {"a": "New first second", "b": ""}


def test_separate_groups_keep_their_own_products(spark, tmp_path):
    rows = [(f"u{g}{u}", f"p{g}{(u + k) % 8}", 4.0, 1) for g in range(3) for u in range(8) for k in (0, 1, 3)]
    spark.createDataFrame(rows, "user_id string, parent_asin string, rating float, timestamp long").write.parquet(f"{tmp_path}/ratings_blocks.parquet")
    found = text.als_block_scores(spark, str(tmp_path)).collect()
    assert len(found) == 24
    for r in found:
        assert (r.block, r.products) == (r.user_id[:2] + "0", 8) and r.own > r.other


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 230)}}
