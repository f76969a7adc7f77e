"""Co-clustering against plain NumPy on made-up ratings."""

import numpy as np
import pandas as pd
import pytest

from tessera.operators import recommenders


def _error(r, mu_u, mu_i, cu, ci, co, avg_u, avg_i):
    return (r - (co[cu, ci] + mu_u - avg_u[cu] + mu_i - avg_i[ci])) ** 2


def test_clusters_take_the_least_squared_error(spark):
    rng = np.random.default_rng(4)
    pairs = rng.permutation(40 * 30)[:500]
    df = pd.DataFrame({"user_id": [f"u{p // 30}" for p in pairs], "movie": [f"m{p % 30}" for p in pairs],
                       "rating": rng.integers(1, 6, 500).astype(float)})
    train = spark.createDataFrame(df)
    # After no round the clusters are the seeded ones, which the estimates of later rounds start from.
    starts = train.selectExpr("user_id", "movie", "int(pmod(xxhash64(0, 'u', user_id), 3)) cu",
                              "int(pmod(xxhash64(0, 'i', movie), 3)) ci").toPandas()
    df = df.merge(starts, on=["user_id", "movie"])
    df["mu_u"], df["mu_i"] = (df.groupby(k)["rating"].transform("mean") for k in ("user_id", "movie"))
    mean = df["rating"].mean()
    for _ in range(3):
        avg_u, avg_i = (df.groupby(c)["rating"].mean().reindex(range(3), fill_value=mean).to_numpy() for c in ("cu", "ci"))
        co = df.pivot_table(index="cu", columns="ci", values="rating").reindex(index=range(3), columns=range(3)).fillna(mean).to_numpy()
        moved = {}
        for key, own in (("user_id", "cu"), ("movie", "ci")):
            errors = pd.DataFrame({c: _error(df["rating"], df["mu_u"], df["mu_i"], *(c if k == own else df[k] for k in ("cu", "ci")),
                                             co, avg_u, avg_i).groupby(df[key]).sum() for c in range(3)})
            moved[own] = df[key].map(errors.idxmin(axis=1))
        df = df.assign(**moved)
    avg_u, avg_i = (df.groupby(c)["rating"].mean().reindex(range(3), fill_value=mean).to_numpy() for c in ("cu", "ci"))
    co = df.pivot_table(index="cu", columns="ci", values="rating").reindex(index=range(3), columns=range(3)).fillna(mean).to_numpy()
    want = np.clip(co[df["cu"], df["ci"]] + df["mu_u"] - avg_u[df["cu"]] + df["mu_i"] - avg_i[df["ci"]], 1, 5)
    got = recommenders.co_clustering(train, train, epochs=3).toPandas()
    both = df.assign(want=want).merge(got, on=["user_id", "movie"])
    assert len(both) == 500 and both["est"].tolist() == pytest.approx(both["want"].tolist(), abs=1e-9)
