"""Streaming jobs end equal to their batch versions and survive a restart."""

import os
import tempfile

import pandas as pd
import pytest

from recoforge.plans import catalog, dataset
from recoforge.streaming import catalog_upsert, daily_reviews, interaction_matrix


def _split_copy(src, n_parts, order=None):
    """Write a table as several parquet files (arrival batches) into a new folder."""
    df = pd.read_parquet(src)
    if order is not None:
        df = df.iloc[order]
    folder = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    size = -(-len(df) // n_parts)
    for i in range(n_parts):
        df.iloc[i * size:(i + 1) * size].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_matrix_stream_equals_batch_across_restart(spark, sf01):
    src = _split_copy(os.path.join(sf01, "ratings_train.parquet"), 4)
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    table, ck = os.path.join(root, "t"), os.path.join(root, "c")
    # first run sees two files, is stopped, then a restart processes the rest once
    first = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    os.rename(os.path.join(src, "part-002.parquet"), os.path.join(first, "part-002.parquet"))
    os.rename(os.path.join(src, "part-003.parquet"), os.path.join(first, "part-003.parquet"))
    interaction_matrix.run(spark, src, table, ck, max_files=1).count()
    os.rename(os.path.join(first, "part-002.parquet"), os.path.join(src, "part-002.parquet"))
    os.rename(os.path.join(first, "part-003.parquet"), os.path.join(src, "part-003.parquet"))
    interaction_matrix.run(spark, src, table, ck, max_files=1).count()
    # a third run with nothing new changes nothing
    got = interaction_matrix.run(spark, src, table, ck).toPandas()
    want = dataset.interaction_matrix(spark, sf01).toPandas()
    m = want.merge(got, on=["user_id", "parent_asin"], suffixes=("_w", "_g"))
    assert len(m) == len(want) == len(got)
    assert (m["n_w"] == m["n_g"]).all()
    assert (m["rating_w"] - m["rating_g"]).abs().max() < 1e-9


def test_daily_reviews_counts_late_rows(spark, sf01):
    src = os.path.join(sf01, "ratings_train.parquet")
    df = pd.read_parquet(src)
    late_first = _split_copy(src, 3, order=list(reversed(range(len(df)))))
    root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    got = daily_reviews.run(spark, late_first, os.path.join(root, "t"), os.path.join(root, "c"), max_files=1)
    got = got.toPandas()
    d = df.dropna(subset=["parent_asin", "rating"]).copy()
    d["rating"] = d["rating"].astype("float64")
    d["day"] = pd.to_datetime(d["timestamp"], unit="ms", utc=True).dt.date
    want = d.groupby(["parent_asin", "day"]).agg(reviews=("rating", "size"), users=("user_id", "nunique"),
                                                 mean_rating=("rating", "mean")).reset_index()
    m = want.merge(got, on=["parent_asin", "day"], suffixes=("_w", "_g"))
    assert len(m) == len(want) == len(got)
    assert (m["reviews_w"] == m["reviews_g"]).all() and (m["users_w"] == m["users_g"]).all()
    assert (m["mean_rating_w"] - m["mean_rating_g"]).abs().max() < 1e-9


def test_catalog_upsert_first_line_wins_out_of_order(spark, sf01):
    src = os.path.join(sf01, "meta_lines.parquet")
    n = len(pd.read_parquet(src))
    shuffled = _split_copy(src, 5, order=list(reversed(range(n))))
    got = catalog_upsert.run(spark, shuffled, tempfile.mkdtemp(prefix="run-", dir="/tmp"), max_files=1).toPandas()
    want = catalog.catalog_with_line(spark, sf01).toPandas()
    assert len(got) == len(want)
    m = want.merge(got, on="id", suffixes=("_w", "_g"))
    assert (m["line_no_w"] == m["line_no_g"]).all()
    assert (m["title_w"] == m["title_g"]).all()
    assert (m["text_w"] == m["text_g"]).all()
