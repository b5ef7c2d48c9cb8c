"""k-means on feature columns with MLlib, best of several seeded starts.

MLlib's k-means (k-means|| initialisation, Lloyd iterations as distributed
aggregates) runs once per seed; the centres with the lowest within-cluster sum
of squares over all rows win. Many rows are first summed up in small cells,
and the starts are fitted to the cells' means, weighted by their rows.

Lloyd passes over the rows themselves then settle the assignment so that every
row sits in the cluster whose centre (the mean of its rows) is nearest, ties
going to the lower cluster number. While the centres stay close to where they
were, only rows near a border between clusters can change sides, so the sums of
all others are kept and most passes read these few rows. Only the k centres and
sums reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.operators.ordering import stored

#: From this many rows on, starts are fitted to cells.
CELLS_FROM = 200_000
#: Cells in one standard deviation of a feature.
CELLS_PER_DEVIATION = 100
#: Cells that one task holds when starts are fitted.
CELLS_PER_TASK = 50_000
#: How far centres may go before all rows are read again, in lengths of their last step.
STEPS_IN_REACH = 16


def _distances(features: list[str], centres: list[list[float]]) -> list[Column]:
    return [sum((F.col(f) - float(c[i])) ** 2 for i, f in enumerate(features)) for c in centres]


def _nearest(features: list[str], centres: list[list[float]]) -> Column:
    dists = _distances(features, centres)
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    return best.cast("int")


def _lead(features: list[str], centres: list[list[float]]) -> Column:
    """How much farther the second nearest centre is than the nearest."""
    dists = F.array_sort(F.array(*[F.sqrt(d) for d in _distances(features, centres)]))
    return F.coalesce(F.get(dists, F.lit(1)) - F.get(dists, F.lit(0)), F.lit(float("inf")))


def _sums(df: DataFrame, features: list[str], centres: list[list[float]]) -> dict[int, list[float]]:
    """Rows and feature sums of each cluster."""
    rows = (df.groupBy(_nearest(features, centres).alias("cluster"))
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f) for f in features]).collect())
    return {r["cluster"]: [float(r[c]) for c in ("n", *features)] for r in rows}


def _means(k: int, *parts: dict[int, list[float]]) -> list[list[float]]:
    """Centres from the sums of all parts."""
    centres = []
    for j in range(k):
        held = [part[j] for part in parts if j in part]
        if not held:
            raise RuntimeError("a cluster lost all of its rows; fewer clusters or another seed are needed")
        n, *sums = map(sum, zip(*held))
        centres.append([s / n for s in sums])
    return centres


def _step(one: list[list[float]], other: list[list[float]]) -> float:
    """Longest way of a centre between two places."""
    return max(sum((a - b) ** 2 for a, b in zip(c0, c1)) ** 0.5 for c0, c1 in zip(one, other))


def _settled(data: DataFrame, features: list[str], centres: list[list[float]], passes: int) -> list[list[float]]:
    """Centres that are the means of the rows nearest to them, by Lloyd passes from ``centres``."""
    k, slots = len(centres), data.sparkSession.sparkContext.defaultParallelism
    while passes > 0:
        origin, centres = centres, _means(k, _sums(data, features, centres))
        passes -= 1
        moved = _step(origin, centres)
        if moved <= 1e-12:
            return centres
        # A row whose lead is above twice the reach keeps its cluster until a centre has left the reach.
        origin, reach = centres, STEPS_IN_REACH * moved
        firm = _lead(features, origin) > 2 * reach + 1e-9
        kept = _sums(data.where(firm), features, origin)
        border = data.where(~firm).select(*features).coalesce(slots).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            while passes > 0 and _step(origin, centres) <= reach:
                last, centres = centres, _means(k, kept, _sums(border, features, centres))
                passes -= 1
                if _step(last, centres) <= 1e-12:
                    return centres
        finally:
            border.unpersist()
    raise RuntimeError("clusters still move after the last pass")


def _cells(data: DataFrame, features: list[str]) -> DataFrame:
    """Means of the rows in each small cell of the feature space, with the number of rows as ``__n``."""
    spread = data.agg(*[F.stddev_pop(f).alias(f) for f in features]).first()
    sides = [F.floor(F.col(f) * (CELLS_PER_DEVIATION / (spread[f] or 1.0))).alias(f"__{f}") for f in features]
    return data.groupBy(*sides).agg(F.count(F.lit(1)).cast("double").alias("__n"), *[F.avg(f).alias(f) for f in features])


def kmeans_best_of(df: DataFrame, key: str, features: list[str], k: int = 4, n_init: int = 10, seed: int = 42,
                   max_iter: int = 100, tol: float = 1e-6, settle_passes: int = 300,
                   workers: int | None = None, cells_from: int = CELLS_FROM) -> DataFrame:
    """Cluster rows (NULL features excluded) into ``k`` groups; returns (key, cluster).

    The ``n_init`` seeded fits are independent Spark jobs and run side by side
    (by default as many at once as the cluster has task slots, up to ``n_init``).
    """
    data = df.select(key, *features)
    for f in features:
        data = data.where(F.col(f).isNotNull())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    points = data.withColumn("__n", F.lit(1.0))
    if data.count() >= cells_from:
        points = stored(_cells(data, features))
        points = points.coalesce(math.ceil(points.count() / CELLS_PER_TASK))
    points = (VectorAssembler(inputCols=features, outputCol="__features").transform(points).select("__features", "__n")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        def fit(i: int):
            model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=tol, featuresCol="__features",
                           predictionCol="cluster", weightCol="__n").fit(points)
            centres = [list(map(float, c)) for c in model.clusterCenters()]
            cost = data.agg(F.sum(F.array_min(F.array(*_distances(features, centres))))).first()[0]
            return cost, i, centres

        slots = workers or min(n_init, df.sparkSession.sparkContext.defaultParallelism)
        with ThreadPoolExecutor(max_workers=max(1, slots)) as pool:
            fits = list(pool.map(fit, range(n_init)))
        centres = _settled(data, features, min(fits)[2], settle_passes)  # lowest cost; ties go to the earliest seed
        return data.select(key, _nearest(features, centres).alias("cluster"))
    finally:
        points.unpersist()
        data.unpersist()
