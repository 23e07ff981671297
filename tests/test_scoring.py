"""Hybrid scoring checked against a brute-force NumPy computation over the stored model."""

import os

import numpy as np
import pandas as pd
import pytest

from recoforge.plans import model


def _tables(data_dir):
    def r(name):
        return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))
    return r("ratings_train"), r("model_users"), r("model_items"), r("item_neighbours"), r("model_info")


def brute_force(data_dir, alpha=None, top_n=10):
    train, users, items, nb, info = _tables(data_dir)
    mu = float(info["global_mean"].iloc[0])
    alpha = float(info["alpha"].iloc[0]) if alpha is None else alpha
    items = items.sort_values("parent_asin").reset_index(drop=True)
    idx = {a: i for i, a in enumerate(items["parent_asin"])}
    V = np.stack(items["als_factors"].to_numpy()).astype(float)
    t = train.dropna(subset=["user_id", "parent_asin", "rating"])
    t = t[t["user_id"].isin(set(users["user_id"])) & t["parent_asin"].isin(idx)]
    H = t.groupby(["user_id", "parent_asin"])["rating"].sum().astype(float)
    nb = nb[nb["neighbour_asin"].isin(idx)]
    sims = {}
    for a, b, s in nb[["parent_asin", "neighbour_asin", "sim"]].itertuples(index=False):
        sims.setdefault(a, []).append((b, float(s)))
    out = {}
    stats = {}
    N = len(items)
    for u, row in users.set_index("user_id").iterrows():
        pref = V @ np.asarray(row["als_factors"], dtype=float)
        hist = H.loc[u] if u in H.index.get_level_values(0) else pd.Series(dtype=float)
        num = np.zeros(N)
        den = np.zeros(N)
        for j, val in hist.items():
            for b, s in sims.get(j, []):
                num[idx[b]] += val * s
                den[idx[b]] += s
        content = np.where(den > 1e-9, num / np.where(den > 0, den, 1), mu)
        pm, ps, cm, cs = pref.mean(), pref.std(), content.mean(), content.std()
        stats[u] = (pm, ps, cm, cs)
        zp = (pref - pm) / ps if ps >= 1e-12 else np.zeros(N)
        zc = (content - cm) / cs if cs >= 1e-12 else np.zeros(N)
        score = alpha * zp + (1 - alpha) * zc
        rated = {idx[j] for j in hist.index}
        cand = [i for i in range(N) if i not in rated]
        cand.sort(key=lambda i: (-score[i], i))
        n = min(top_n, N - len(rated))
        out[u] = [(items["parent_asin"][i], score[i]) for i in cand[:max(n, 0)]]
    return out, stats


@pytest.fixture(scope="module")
def expected(sf001):
    return brute_force(sf001)


def test_standardization_matches_numpy(spark, sf001, expected):
    _, stats = expected
    got = model.score_standardization(spark, sf001).toPandas().set_index("user_id")
    assert len(got) == len(stats)
    for u, (pm, ps, cm, cs) in stats.items():
        g = got.loc[u]
        assert g["pref_mean"] == pytest.approx(pm, abs=1e-9)
        assert g["pref_std"] == pytest.approx(ps, rel=1e-7, abs=1e-9)
        assert g["content_mean"] == pytest.approx(cm, abs=1e-9)
        assert g["content_std"] == pytest.approx(cs, rel=1e-7, abs=1e-9)


def test_recommend_topn_matches_numpy(spark, sf001, expected):
    recs, _ = expected
    got = model.recommend_topn(spark, sf001).toPandas()
    assert (got["collaborative"] + got["content"] - got["score"]).abs().max() < 1e-9
    for u, picks in recs.items():
        mine = got[got["user_id"] == u].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(picks) + 1))
        np.testing.assert_allclose(mine["score"].to_numpy(), [s for _, s in picks], atol=1e-9)
        for (a, s), b in zip(picks, mine["parent_asin"]):
            if a != b:
                # only exact-score ties may swap places
                assert abs(s - dict(picks).get(b, np.inf)) < 1e-9


def test_blocks_do_not_change_any_pick(spark, sf001, monkeypatch):
    from recoforge.operators import scoring
    ranked = lambda: [sorted(map(tuple, f(spark, sf001).collect())) for f in (model.recommend_topn, model.random_baseline)]
    whole = ranked()
    monkeypatch.setattr(scoring, "ITEMS_PER_BLOCK", 70)
    parts = ranked()
    assert [r[:3] for r in parts[0]] == [r[:3] for r in whole[0]]
    np.testing.assert_allclose(parts[1], whole[1])


def test_users_and_items_are_written_once_however_many_blocks_there_are(spark, sf001, monkeypatch):
    from recoforge.operators import scoring
    monkeypatch.setattr(scoring, "ITEMS_PER_BLOCK", 70)
    ctx = model.ModelContext(spark, sf001)
    picks = scoring.rank_items(ctx.features(), ctx.item_side(), [scoring.Variant("hybrid")], ctx.mu)
    plan = picks._jdf.queryExecution().executedPlan().toString()
    assert "explode" not in plan and "CartesianProduct" in plan
    assert "Exchange" not in plan[:plan.index("CartesianProduct")]  # lists of several blocks are merged where they arise


def test_alpha_one_ranks_by_preference(spark, sf001):
    got = model.recommend_topn(spark, sf001, alpha=1.0).toPandas()
    assert (got["content"].abs() < 1e-12).all()
    for _, g in got.groupby("user_id"):
        s = g.sort_values("rank")["score"].to_numpy()
        assert (np.diff(s) <= 1e-12).all()


def test_no_pick_in_history(spark, sf001):
    recs = model.recommend_topn(spark, sf001).toPandas()
    train, users, items, _, _ = _tables(sf001)
    hist = set(map(tuple, train.dropna()[["user_id", "parent_asin"]].to_numpy()))
    assert not any((u, i) in hist for u, i in recs[["user_id", "parent_asin"]].to_numpy())


def test_content_scores_direction(spark, sf001):
    train, users, items, nb, info = _tables(sf001)
    got = model.content_scores(spark, sf001).toPandas()
    assert ((got["den"] > 0) & got["num"].notna()).all()
    # every target is reached from a rated item whose list holds it
    t = train.dropna()
    rated = set(map(tuple, t[["user_id", "parent_asin"]].to_numpy()))
    lists = nb.groupby("neighbour_asin")["parent_asin"].apply(set).to_dict()
    for u, i in got[["user_id", "parent_asin"]].head(200).to_numpy():
        assert any((u, j) in rated for j in lists.get(i, ()))


def test_content_scores_are_finished_where_users_meet_products(spark, sf001, monkeypatch):
    """Users reach many more products than they rate, so nothing may travel for each of them."""
    from recoforge.operators import scoring
    monkeypatch.setattr(scoring, "ITEMS_PER_BLOCK", 70)
    ctx = model.ModelContext(spark, sf001)
    want = scoring.content_from_hits(scoring.neighbour_hits(ctx.history, ctx.model), ctx.mu).toPandas()
    scores = model.content_scores(spark, sf001)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("MapInArrow")]
    key = ["user_id", "parent_asin"]
    both = want.merge(scores.toPandas(), on=key, suffixes=("", "_found"), validate="one_to_one")
    assert len(both) == len(want) == scores.count()
    for column in ("num", "den", "content"):
        np.testing.assert_allclose(both[f"{column}_found"], both[column])


def test_new_users_get_the_vectors_that_training_would_give_them(spark, sf001, tmp_path):
    train, users, items, nb, info = _tables(sf001)
    known = users.sort_values("user_id").iloc[::2]  # the others are new to this model
    for name, table in [("ratings_train", train), ("model_users", known), ("model_items", items), ("item_neighbours", nb), ("model_info", info)]:
        table.to_parquet(tmp_path / f"{name}.parquet")
    got = model.recommend_new_users(spark, str(tmp_path)).toPandas()
    v = np.stack(items["als_factors"]).astype(float)
    rows = train.dropna(subset=["user_id", "parent_asin", "rating"])
    rows = rows[~rows["user_id"].isin(known["user_id"]) & rows["parent_asin"].isin(items["parent_asin"])]
    vectors = {}
    for user, mine in rows.groupby("user_id"):
        total = mine.groupby("parent_asin")["rating"].sum().reindex(items["parent_asin"]).to_numpy()
        weight = 1 + 8 * np.nan_to_num(total)
        wanted = weight * ~np.isnan(total)
        vectors[user] = np.linalg.solve((v * weight[:, None]).T @ v + 0.05 * np.eye(v.shape[1]), v.T @ wanted)
    pd.DataFrame({"user_id": vectors.keys(), "als_factors": vectors.values()}).to_parquet(tmp_path / "model_users.parquet")
    want, _ = brute_force(tmp_path)
    assert set(got["user_id"]) == {u for u, picks in want.items() if picks}
    for user, mine in got.sort_values("rank").groupby("user_id"):
        np.testing.assert_allclose(mine["score"], [s for _, s in want[user]], atol=1e-6)


def test_neighbour_hits_do_not_widen_the_rows_of_users(spark):
    """Users reach far more products than they rate; their rows must hold only what they rated."""
    from recoforge.operators import scoring
    from recoforge.sources.model import ModelBundle
    ids = [f"P{i:03d}" for i in range(300)]
    items = spark.createDataFrame([(i, [1.0], [1.0], 0.0) for i in ids], "parent_asin string, als_factors array<double>, factors array<double>, bias double")
    users = spark.createDataFrame([("u", [1.0], [1.0], 0.0)], "user_id string, als_factors array<double>, factors array<double>, bias double")
    lists = spark.createDataFrame([("P000", i, 0.5) for i in ids[1:]], "parent_asin string, neighbour_asin string, sim double")
    model = ModelBundle(users, items, lists, None)
    history = spark.createDataFrame([("u", "P000", 5.0)], "user_id string, parent_asin string, value double")
    links = scoring.linked_items(model)
    row = scoring.user_features(model, history, links, 3.0).first()
    assert (row["d1"], row["d2"]) == (2.0 * 299, 4.0 * 299)
    assert max(len(v) for v in row if isinstance(v, list)) == 1


def test_leading_scores_hold_the_best_and_the_first_of_equal_ones():
    from recoforge.operators.scoring import _leading
    score = np.random.default_rng(1).integers(0, 40, (30, 1000)).astype(float)
    score[3, 5:] = -np.inf
    score[4] = 7.0
    for row, found in zip(score, _leading(score, 10)):
        best = [i for i in np.lexsort((np.arange(1000), -row))[:10] if np.isfinite(row[i])]
        assert set(best) <= set(found) and len(found) < 200


def test_equal_ratings_give_equal_long_tail_predictions(spark, tmp_path):
    """Weighted means of equal ratings differ by rounding, which must not decide between products. The shop is made up."""
    rng = np.random.default_rng(3)
    ids = [f"P{i:02d}" for i in range(60)]
    lists = [(a, b, float(rng.random())) for a in ids[:5] for b in ids[5:]]
    tables = {
        "ratings_train": pd.DataFrame({"user_id": "u", "parent_asin": ids[:5], "rating": np.float32(4.1), "timestamp": 1}),
        "model_users": pd.DataFrame({"user_id": ["u"], "als_factors": [[1.0]], "factors": [[0.0]], "bias": [0.0]}),
        "model_items": pd.DataFrame({"parent_asin": ids, "als_factors": [[1.0]] * 60, "factors": [[0.0]] * 60, "bias": 0.0}),
        "item_neighbours": pd.DataFrame(lists, columns=["parent_asin", "neighbour_asin", "sim"]).astype({"sim": "float32"}),
        "model_info": pd.DataFrame({"format_version": [3], "global_mean": [3.0], "alpha": [0.5], "n_factors": [1], "sigma": [[1.0]]}),
    }
    for name, table in tables.items():
        table.to_parquet(tmp_path / f"{name}.parquet")
    found = model.longtail_mix(spark, str(tmp_path)).toPandas().sort_values("rank")
    assert found["parent_asin"].tolist() == ids[5:15] and found["prediction"].nunique() == 1
