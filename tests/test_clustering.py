"""k-means recovers planted clusters and leaves every member at its nearest centre."""

from __future__ import annotations

import numpy as np
import pandas as pd

from carteira.operators.clustering import kmeans_best_of


def test_planted_clusters(spark):
    rng = np.random.default_rng(4)
    centres = np.array([[0, 0], [6, 0], [0, 6], [6, 6]], dtype=float)
    labels = rng.integers(0, 4, 800)
    pts = centres[labels] + rng.normal(0, 0.5, (800, 2))
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(800), "a": pts[:, 0], "b": pts[:, 1]}))
    out = kmeans_best_of(df, "k", ["a", "b"], k=4, n_init=3, seed=42).toPandas().sort_values("k")
    found = out["cluster"].to_numpy()
    # same partition up to renaming
    pairs = {(t, f) for t, f in zip(labels, found)}
    assert len(pairs) == 4
    means = np.array([pts[found == j].mean(axis=0) for j in range(4)])
    dist = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == found).all()


def test_starts_fitted_to_cells_settle_on_all_rows(spark):
    rng = np.random.default_rng(8)
    pts = rng.gamma(2.0, 1.0, (6000, 2))  # no gaps between clusters, so many rows lie near a border
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(6000), "a": pts[:, 0], "b": pts[:, 1]}))

    def labels(**more):
        found = kmeans_best_of(df, "k", ["a", "b"], k=4, n_init=2, seed=42, **more).toPandas().sort_values("k")["cluster"].to_numpy()
        means = np.array([pts[found == j].mean(axis=0) for j in range(4)])
        dist = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
        assert (dist.argmin(axis=1) == found).all()
        return dist.min(axis=1).sum()

    assert labels(cells_from=1) <= 1.02 * labels()
