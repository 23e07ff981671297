"""Factorizations on small made-up rating matrices with known structure."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoforge.operators.interactions import undamped_residuals
from recoforge.plans.text import fit_als


def _cells(spark, pairs):
    return spark.createDataFrame([(f"u{u:02d}", f"i{i:02d}", float(r), 1) for u, i, r in pairs],
                                 "user_id string, parent_asin string, rating double, n long")


def _factors(frame, kind):
    return {r.id: np.asarray(r.factors, dtype=float) for r in frame[frame["kind"] == kind].itertuples()}


def test_als_objective_below_zero_factors(spark):
    rng = np.random.default_rng(1)
    pairs = [(u, i, float(rng.integers(1, 6))) for u in range(15) for i in rng.choice(12, 5, replace=False)]
    f = fit_als(_cells(spark, pairs), rank=4, iterations=10, reg=0.05).toPandas()
    users = {r.id: np.asarray(r.factors, dtype=float) for r in f[f["kind"] == "user"].itertuples()}
    items = {r.id: np.asarray(r.factors, dtype=float) for r in f[f["kind"] == "item"].itertuples()}
    obs = {(f"u{u:02d}", f"i{i:02d}"): r for u, i, r in pairs}
    loss = 0.0
    zero = 0.0
    for u, x in users.items():
        for i, v in items.items():
            c = 1 + 40 * obs[(u, i)] / 5 if (u, i) in obs else 1.0
            p = 1.0 if (u, i) in obs else 0.0
            loss += c * (p - x @ v) ** 2
            zero += c * p
    loss += 0.05 * (sum(x @ x for x in users.values()) + sum(v @ v for v in items.values()))
    assert loss <= zero


def test_undamped_residuals(spark):
    cells = spark.createDataFrame([("a", "x", 5.0), ("a", "y", 2.0), ("b", "x", 2.0)], "user_id string, parent_asin string, rating double")
    found = {(r.user_id, r.parent_asin): r.residual for r in undamped_residuals(cells).collect()}
    assert found == pytest.approx({("a", "x"): 5 + 3 - 3.5 - 3.5, ("a", "y"): 2 + 3 - 3.5 - 2, ("b", "x"): 2 + 3 - 2 - 3.5})
