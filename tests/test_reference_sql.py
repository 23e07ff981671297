"""Jobs compared with the DuckDB statements of what they return."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from recoforge.plans import catalog, dataset, model, timeline
from recoforge.plans.reference_sql import ORACLE_SQL

TABLES = ("ratings_train", "ratings_valid", "ratings_test", "model_users", "model_items", "item_neighbours", "model_info", "cart_lines")
JOBS = {
    "popularity_threshold": dataset.popularity_threshold,
    "ratings_rejects": dataset.ratings_rejects,
    "basket_totals": catalog.basket_totals,
    "drop_null_keys": dataset.drop_null_keys,
    "interaction_matrix": dataset.interaction_matrix,
    "eda_profile": dataset.eda_profile,
    "single_pass_filter": dataset.single_pass_filter,
    "mean_bias": dataset.mean_bias,
    "item_popularity": model.item_popularity,
    "content_scores": model.content_scores,
    "similar_items_all": model.similar_items_all,
    "ratings_as_of": timeline.ratings_as_of,
    "rating_trend": timeline.rating_trend,
    "review_rings": timeline.review_rings,
}


def _canon(df):
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].astype("float64").round(6)
        else:
            df[c] = df[c].astype(object).where(df[c].notna(), None).map(lambda x: list(x) if isinstance(x, np.ndarray) else x).astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf01, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    want = con.execute(ORACLE_SQL[name]).df()
    got = JOBS[name](spark, sf01).toPandas()[list(want.columns)]
    pd.testing.assert_frame_equal(_canon(got), _canon(want), check_dtype=False)
