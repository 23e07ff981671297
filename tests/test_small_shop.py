"""Jobs on a shop of four products and two known shoppers, made up for the test; all answers are worked out by hand."""

import json

import pandas as pd
import pytest

from recoforge.operators import interactions
from recoforge.plans import dataset, model


def _ratings(*rows):
    table = pd.DataFrame(rows, columns=["user_id", "parent_asin", "rating"]).assign(timestamp=1)
    return table.astype({"rating": "float32"})


def _lines(*ids):
    lines = [json.dumps({"parent_asin": i, "title": f"Product {i}", "rating_number": n}) for n, i in enumerate(ids)]
    return pd.DataFrame({"line_no": range(len(ids)), "line": lines})


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    tables = {
        "ratings_train": _ratings(("u1", "a", 5), ("u1", "b", 2), ("u2", "d", 4), ("new", "a", 1)),
        "ratings_valid": _ratings(("u1", "d", 5)),
        "ratings_test": _ratings(("u1", "c", 4), ("u2", "a", 3), ("new", "b", 2), ("u1", "gone", 5)),
        "meta_lines": _lines("a", "b", "c", "d"),
        "model_users": pd.DataFrame({"user_id": ["u1", "u2"], "als_factors": [[1.0], [-1.0]], "factors": [[1.0], [0.0]], "bias": [0.5, 0.0]}),
        "model_items": pd.DataFrame({"parent_asin": list("abcd"), "als_factors": [[3.0], [2.0], [1.0], [0.0]],
                                     "factors": [[0.5], [0.0], [0.0], [9.0]], "bias": [0.0, 1.0, 0.0, 0.0]}),
        "item_neighbours": pd.DataFrame({"parent_asin": ["a", "a", "b"], "neighbour_asin": ["b", "c", "c"], "sim": [0.5, 0.25, 0.5]}),
        "model_info": pd.DataFrame({"format_version": [3], "global_mean": [3.0], "alpha": [0.5], "n_factors": [1], "sigma": [[1.0]]}),
    }
    folder = tmp_path_factory.mktemp("shop")
    for name, table in tables.items():
        table.to_parquet(folder / f"{name}.parquet")
    return str(folder)


def _rows(found, *columns):
    return sorted(tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in found.select(*columns).collect())


def test_signals_of_held_out_pairs(spark, shop):
    found = model.pair_scores(spark, shop)
    assert _rows(found, "user_id", "parent_asin", "preference", "rating_score", "content") == [
        ("u1", "c", 1.0, 3.5, 3.0), ("u1", "d", 0.0, 12.5, 3.0), ("u2", "a", -3.0, 3.0, 3.0)]


def test_predicted_ratings_and_their_errors(spark, shop):
    assert _rows(model.predict_rating(spark, shop), "user_id", "prediction", "error") == [("u1", 3.25, -0.75), ("u2", 3.0, 0.0)]
    assert _rows(model.rmse_mae(spark, shop), "rmse", "mae", "pairs") == [(0.5303, 0.375, 2)]


def test_predictions_for_unknown_users_and_products(spark, shop):
    assert _rows(model.predict_with_defaults(spark, shop), "user_id", "parent_asin", "cf", "cb", "prediction") == [
        ("new", "b", 3.0, 1.0, 2.0), ("u1", "c", 3.5, 3.0, 3.25), ("u1", "gone", 3.0, 3.0, 3.0), ("u2", "a", 3.0, 4.0, 3.5)]


def test_history_starts_with_the_highest_rating(spark, shop):
    assert _rows(model.user_history(spark, shop), "user_id", "rank", "parent_asin", "user_rating") == [
        ("u1", 1, "a", 5.0), ("u1", 2, "b", 2.0), ("u2", 1, "d", 4.0)]


def test_biases_shrink_towards_zero(spark):
    cells = spark.createDataFrame([("u1", "a", 5.0), ("u1", "b", 3.0), ("u2", "a", 1.0)], "user_id string, parent_asin string, rating double")
    users = interactions.user_biases(cells)
    assert _rows(users, "user_id", "n", "bias") == [("u1", 2, 0.1667), ("u2", 1, -0.1818)]
    assert _rows(interactions.item_biases(cells, users), "parent_asin", "n", "bias") == [("a", 2, 0.0013), ("b", 1, -0.0152)]


def test_build_drops_users_left_over_by_products_without_metadata(spark, tmp_path):
    rows = [(u, i, 5) for u, items in {"u1": "ab", "u2": "ab", "u3": "ae", "u4": "be"}.items() for i in items]
    _ratings(*rows).to_parquet(tmp_path / "ratings_train.parquet")
    _lines("a", "b", "c").to_parquet(tmp_path / "meta_lines.parquet")
    built = dataset.build_interactions(spark, str(tmp_path), rate=1.0, min_user=2, min_item=2)
    assert _rows(built, "user_id", "parent_asin") == [("u1", "a"), ("u1", "b"), ("u2", "a"), ("u2", "b")]


def test_popular_products_need_three_ratings(spark, tmp_path):
    rows = [("p", (5, 4, 4)), ("q", (5, 5)), ("r", (4, 4, 4, 5)), ("s", (4, 5, 4))]
    _ratings(*[(f"u{n}", i, v) for i, values in rows for n, v in enumerate(values)], (None, "q", 5)).to_parquet(tmp_path / "ratings_train.parquet")
    assert _rows(dataset.cold_start_popular(spark, str(tmp_path)), "rank", "parent_asin", "avg_rating", "count") == [
        (1, "p", 4.33, 3), (2, "s", 4.33, 3), (3, "r", 4.25, 4)]
