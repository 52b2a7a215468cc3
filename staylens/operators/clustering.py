"""k-means segments with MLlib, made repeatable.

Points are unscaled feature tuples. Many rows share the same tuple (word counts and
review counts are small integers; hotels share scores), so rows are first collapsed to
distinct tuples with a weight. k-means on weighted distinct points runs the same
Lloyd steps as on the raw rows, because a center is a weighted mean, while every
iteration reads a table that is orders of magnitude smaller.

MLlib's fit stops after ``max_iter`` rounds or when centers move less than ``tol``;
its result is then polished with Lloyd steps until the centers stand still, so the
returned centers are a converged fit: each point is nearest its own center and each
center is its points' mean. Cluster ids from MLlib carry no meaning; centers are
numbered by ascending coordinates instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Center = tuple[float, ...]


def weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct feature tuples with their row counts as ``weight``; rows with a null feature are left out."""
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    return df.where(complete).groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def squared_distance(features: Sequence[str], center: Center) -> Column:
    terms = [(F.col(f).cast("double") - F.lit(float(c))) * (F.col(f).cast("double") - F.lit(float(c)))
             for f, c in zip(features, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_center(features: Sequence[str], centers: Sequence[Center]) -> Column:
    """Id (position in ``centers``) of the center at least squared Euclidean distance.

    A tie goes to the lower id: structs compare by distance first, then by id. Null
    when any feature is null. Pure column arithmetic, compiled with the rest of the stage.
    """
    candidates = [F.struct(squared_distance(features, c).alias("d"), F.lit(i).alias("id"))
                  for i, c in enumerate(centers)]
    chosen = F.array_min(F.array(*candidates)).getField("id")
    any_null = F.lit(False)
    for f in features:
        any_null = any_null | F.col(f).isNull()
    return F.when(any_null, F.lit(None).cast("int")).otherwise(chosen)


def _weighted_means(points: DataFrame, features: Sequence[str], centers: Sequence[Center]) -> dict[int, Center]:
    assigned = points.withColumn("_c", nearest_center(features, centers))
    sums = assigned.groupBy("_c").agg(
        F.sum("weight").alias("_w"),
        *[F.sum(F.col(f) * F.col("weight")).alias(f"_s{i}") for i, f in enumerate(features)])
    out = {}
    for row in sums.collect():
        out[row["_c"]] = tuple(row[f"_s{i}"] / row["_w"] for i in range(len(features)))
    return out


def polish(points: DataFrame, features: Sequence[str], centers: Sequence[Center],
           tolerance: float = 1e-9) -> list[Center]:
    """Lloyd steps on weighted points until no center moves by more than ``tolerance`` of its value.

    Each step is one aggregation of the weighted points; only ``k`` centers reach the
    driver. A center that loses all its points stays where it is. Every step lowers the
    total distance, so the steps come to an end however many there are.
    """
    current = [tuple(float(v) for v in c) for c in centers]
    while True:
        means = _weighted_means(points, features, current)
        updated = [means.get(i, c) for i, c in enumerate(current)]
        moved = max(abs(u - v) / max(1.0, abs(v)) for new, old in zip(updated, current) for u, v in zip(new, old))
        current = updated
        if moved <= tolerance:
            return current


def fit_centers(df: DataFrame, features: Sequence[str], k: int = 3, seed: int = 1, max_iter: int = 30,
                tol: float = 1e-4) -> tuple[list[Center], list[int]]:
    """Fit ``k`` centers on the rows of ``df``; return them in ascending order with their sizes.

    A size is the number of rows nearest that center. The weighted points are cached
    for the fit and released afterwards. Fails when the points have fewer than ``k``
    distinct tuples, since MLlib would return fewer centers than the caller names.
    """
    points = weighted_points(df, features).persist()
    try:
        distinct = points.count()
        if distinct < k:
            raise ValueError(f"{distinct} distinct points cannot form {k} clusters")
        vectors = VectorAssembler(inputCols=list(features), outputCol="_features").transform(points)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features",
                       weightCol="weight").fit(vectors)
        initial = [tuple(float(v) for v in c) for c in model.clusterCenters()]
        centers = sorted(polish(points, features, initial))
        sizes = cluster_sizes(points, features, centers)
    finally:
        points.unpersist()
    return centers, sizes


def cluster_sizes(points: DataFrame, features: Sequence[str], centers: Sequence[Center]) -> list[int]:
    """Rows (total weight) nearest each center, in the order of ``centers``."""
    assigned = points.withColumn("_c", nearest_center(features, centers))
    found = {r["_c"]: int(r["n"]) for r in assigned.groupBy("_c").agg(F.sum("weight").alias("n")).collect()}
    return [found.get(i, 0) for i in range(len(centers))]
