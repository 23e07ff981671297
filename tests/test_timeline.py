"""Jobs on the times of ratings against plain loops over small made-up tables."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from recoforge.operators.timeline import close_pairs
from recoforge.plans import timeline

RATINGS = "user_id string, parent_asin string, rating float, timestamp long"
DAY = timeline.DAY_MS


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Rating files with ties, copies, nulls, gaps, a busy product and a busy reviewer."""
    rng = random.Random(4)
    user = lambda: rng.choice(["all", None, *(f"u{i}" for i in range(12))])
    product = lambda: rng.choice(["p0", "p0", "p0", "P0", None, "p1", "p2", "p3"])
    time = lambda: rng.choice([0, 5, 7 * DAY, 40 * DAY]) + rng.randrange(90) * DAY // 2 + rng.choice([0, 1, DAY - 1])
    row = lambda: (user(), product(), rng.choice([None, 1.0, 2.0, 5.0]), time())
    train = [row() for _ in range(400)]
    train += train[:20]
    held = {s: [(f"{s}{i}", rng.choice(["p0", "p1", "new"]), float(rng.randrange(1, 6)), time()) for i in range(30)] for s in ("valid", "test")}
    path = tmp_path_factory.mktemp("shop")
    for name, rows in {"train": train, **held}.items():
        spark.createDataFrame(rows, RATINGS).write.parquet(f"{path}/ratings_{name}.parquet")
    return str(path), train, held


def test_ratings_as_of(spark, shop):
    path, train, held = shop
    past = [r for r in train + held["valid"] + held["test"] if r[1] is not None and r[2] is not None]
    found = {(r.user_id, r.split): r for r in timeline.ratings_as_of(spark, path).collect()}
    assert len(found) == 60
    for split, rows in held.items():
        for user, product, rating, time in rows:
            before = [r[2] for r in past if r[1] == product and r[3] < time]
            r = found[user, split]
            assert (r.parent_asin, r.rating, r.timestamp, r.ratings_before) == (product, rating, time, len(before))
            assert r.mean_before == (pytest.approx(sum(before) / len(before)) if before else None)


def test_rating_trend(spark, shop):
    path, train, _ = shop
    daily = defaultdict(list)
    for _, product, rating, time in train:
        if product is not None and rating is not None:
            daily[product, time // DAY].append(rating)
    span = lambda product, a, b: [x for day in range(a, b + 1) for x in daily.get((product, day), [])]
    found = {(r.parent_asin, r.day): r for r in timeline.rating_trend(spark, path).collect()}
    assert len(found) == len(daily)
    for product, day in list(daily):
        now, earlier = span(product, day - 29, day), span(product, day - 59, day - 30)
        r = found[product, dt.date(1970, 1, 1) + dt.timedelta(days=day)]
        assert (r.ratings_30d, r.mean_30d) == (len(now), pytest.approx(sum(now) / len(now)))
        assert r.change == (pytest.approx(r.mean_30d - sum(earlier) / len(earlier)) if earlier else None)


def plain_pairs(rows, within):
    return {(a[0], b[0], a[1]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] and abs(a[3] - b[3]) <= within}


def test_review_rings(spark, shop):
    path, train, _ = shop
    met = defaultdict(list)
    for a, b, product in plain_pairs([r for r in train if None not in r], 7 * DAY):
        met[a, b].append(product)
    want = {pair: sorted(products) for pair, products in met.items() if len(products) >= 3}
    found = {(r.user_a, r.user_b): r for r in timeline.review_rings(spark, path).collect()}
    assert {pair: r.parent_asins for pair, r in found.items()} == want and want
    assert all(r.products == len(r.parent_asins) for r in found.values())


def test_close_pairs_of_split_slots_and_at_the_border(spark):
    rng = random.Random(6)
    rows = [(f"u{rng.randrange(25)}", rng.choice("xy"), 1.0, rng.randrange(-40, 60)) for _ in range(150)] + [("a", "z", 1.0, 0), ("b", "z", 1.0, 10), ("c", "z", 1.0, 21)]
    found = close_pairs(spark.createDataFrame(rows, RATINGS), "user_id", "parent_asin", "timestamp", 10, side_rows=4).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_pairs(rows, 10)
