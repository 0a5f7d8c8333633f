"""Driving styles: k-means on the two event rates, then named clusters.

Each vehicle is a point (rapid_accel_per_trip, harsh_brake_per_trip), NULL as 0,
unscaled, with Euclidean distance.  Lloyd iterations run as DataFrame
aggregations: the k centroids travel as literals inside the assignment
expression, and each round collects only k rows (one per cluster).  Centroid
means are exact decimals, so the iteration gives the same clusters for any
partitioning of the points.

The fixed start puts centroids 0, 1, 2 at each feature's minimum, mean and
maximum (for other k, evenly between minimum and maximum).  The best-of-starts
variant adds MLlib k-means runs from seeded random starts, refines each to a
fixed point with the same iteration and keeps the lowest cost.

Clusters are then ranked by their mean unfilled rapid_accel_per_trip: the
lowest is 'smooth', the highest 'aggressive', any other 'regular'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from drivescope.functions.numeric import exact
from drivescope.schemas import AGGRESSIVE, REGULAR, SMOOTH, STYLE_FEATURES

TOLERANCE = 1e-9
MAX_ITER = 500


def style_features(profiles: DataFrame, features: Sequence[str] = STYLE_FEATURES) -> DataFrame:
    """vehicle_id and the clustering features with NULL as 0, unscaled."""
    return profiles.select("vehicle_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in features])


def _sqdist(features: Sequence[str], center: Sequence[float]) -> Column:
    terms = [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(features, center)]
    return sum(terms[1:], terms[0])


def assign(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centroid; ties go to the lowest index."""
    distances = _distances(features, centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _distances(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    return F.array(*[_sqdist(features, c) for c in centers])


def _fixed_start(points: DataFrame, features: Sequence[str], k: int) -> list[list[float]] | None:
    aggs = []
    for f in features:
        aggs += [F.min(f).alias(f"mn_{f}"), F.avg(F.col(f"_e_{f}")).cast("double").alias(f"av_{f}"), F.max(f).alias(f"mx_{f}")]
    row = points.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    if row["n"] == 0:
        return None
    if k == 3:
        return [[row[f"{p}_{f}"] for f in features] for p in ("mn", "av", "mx")]
    if k == 1:
        return [[row[f"av_{f}"] for f in features]]
    return [
        [row[f"mn_{f}"] + (row[f"mx_{f}"] - row[f"mn_{f}"]) * i / (k - 1) for f in features] for i in range(k)
    ]


def _means(points: DataFrame, features: Sequence[str], centers) -> dict[int, list[float]]:
    rows = (
        points.withColumn("_c", assign(features, centers))
        .groupBy("_c")
        .agg(*[F.avg(F.col(f"_e_{f}")).cast("double").alias(f) for f in features])
        .collect()
    )
    return {r["_c"]: [r[f] for f in features] for r in rows}


def lloyd(
    points: DataFrame,
    features: Sequence[str],
    centers: list[list[float]],
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITER,
) -> list[list[float]]:
    """Iterate assignment and mean update until no centroid moves more than tol.

    An empty cluster keeps its centroid.  The returned centroids are the means of
    the final assignment, so every point is nearest to its own cluster's mean.
    """
    centers = [list(c) for c in centers]
    for _ in range(max_iter):
        means = _means(points, features, centers)
        moved = 0.0
        new = []
        for i, c in enumerate(centers):
            m = means.get(i, c)
            moved = max(moved, max(abs(a - b) for a, b in zip(m, c)) if c else 0.0)
            new.append(m)
        if moved <= tol:
            return new
        centers = new
    raise RuntimeError(f"k-means still moves by {moved:g} after {max_iter} iterations; raise max_iter or tol")


def clustering_cost(points: DataFrame, features: Sequence[str], centers) -> float:
    if not centers:
        return 0.0
    v = points.agg(F.sum(F.array_min(_distances(features, centers)))).first()[0]
    return float(v) if v is not None else 0.0


def _persisted_points(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """The points with their exact decimal copies, cached for the iterations.

    There is one point per vehicle; the cache holds four numbers per vehicle and
    is released when the fit ends.
    """
    pts = style_features(profiles, features)
    pts = pts.select(*features, *[exact(f).alias(f"_e_{f}") for f in features])
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    pts.count()
    return pts


def fit_fixed_start(profiles: DataFrame, k: int = 3, features: Sequence[str] = STYLE_FEATURES):
    """Centroids and cost of k-means from the deterministic start."""
    points = _persisted_points(profiles, features)
    try:
        start = _fixed_start(points, features, k)
        if start is None:
            return [], 0.0
        centers = lloyd(points, features, start)
        return centers, clustering_cost(points, features, centers)
    finally:
        points.unpersist()


def fit_best_of_starts(
    profiles: DataFrame,
    k: int = 3,
    starts: int = 10,
    seed: int = 42,
    features: Sequence[str] = STYLE_FEATURES,
):
    """Lowest-cost k-means over the fixed start and ``starts - 1`` seeded MLlib runs."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = _persisted_points(profiles, features)
    try:
        start = _fixed_start(points, features, k)
        if start is None:
            return [], 0.0
        best = lloyd(points, features, start)
        best_cost = clustering_cost(points, features, best)
        vectors = VectorAssembler(inputCols=list(features), outputCol="_v").transform(points)
        for i in range(max(starts - 1, 0)):
            model = KMeans(k=k, seed=seed + i, featuresCol="_v", maxIter=300, tol=1e-9).fit(vectors)
            centers = lloyd(points, features, [list(map(float, c)) for c in model.clusterCenters()])
            cost = clustering_cost(points, features, centers)
            if cost < best_cost * (1 - 1e-12):
                best, best_cost = centers, cost
        # Number the clusters in centroid order so that equal solutions get equal numbers.
        used = _means(points, features, best)
        best = sorted((best[i] for i in used), key=tuple)
        return best, clustering_cost(points, features, best)
    finally:
        points.unpersist()


def with_clusters(profiles: DataFrame, centers, cost: float, features: Sequence[str] = STYLE_FEATURES) -> DataFrame:
    filled = {f: F.coalesce(F.col(f), F.lit(0.0)) for f in features}
    if not centers:
        return profiles.withColumns({"cluster": F.lit(None).cast("int"), "cost": F.lit(float(cost))})
    tmp = {f"_p_{f}": c for f, c in filled.items()}
    out = profiles.withColumns(tmp).withColumn("cluster", assign(list(tmp), centers))
    return out.drop(*tmp).withColumn("cost", F.lit(float(cost)))


def cluster_vehicles(profiles: DataFrame, k: int = 3) -> DataFrame:
    """Per vehicle: the two filled rates, its cluster from the fixed start and the cost."""
    centers, cost = fit_fixed_start(profiles, k)
    return with_clusters(style_features(profiles), centers, cost).select(
        "vehicle_id", *STYLE_FEATURES, "cluster", "cost"
    )


def cluster_vehicles_best_of_starts(profiles: DataFrame, k: int = 3, starts: int = 10, seed: int = 42) -> DataFrame:
    centers, cost = fit_best_of_starts(profiles, k, starts, seed)
    return with_clusters(profiles, centers, cost).select("vehicle_id", "cluster", "cost")


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Vehicles and mean unfilled rapid_accel_per_trip per non-empty cluster."""
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg(exact("rapid_accel_per_trip")).cast("double").alias("mean_rapid_rate"),
    )


def rank_clusters(means: DataFrame) -> DataFrame:
    """Rank clusters by mean rapid rate ascending, equal means by cluster, NULL last.

    The window has no partition key on purpose: it sees one row per cluster (k).
    """
    w = Window.orderBy(F.col("mean_rapid_rate").asc_nulls_last(), F.col("cluster").asc())
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    ranked = means.withColumns({"rank": F.row_number().over(w).cast("int"), "_n": n})
    return ranked.select(
        "cluster",
        "mean_rapid_rate",
        "rank",
        (F.col("rank") == 1).alias("is_lowest"),
        (F.col("rank") == F.col("_n")).alias("is_highest"),
    )


def style_of_rank() -> Column:
    return (
        F.when(F.col("is_lowest"), F.lit(SMOOTH))
        .when(F.col("is_highest"), F.lit(AGGRESSIVE))
        .otherwise(F.lit(REGULAR))
    )


def label_styles(clustered: DataFrame) -> DataFrame:
    """Add cluster_rate and style to clustered vehicles.

    The ranked table has one row per cluster, at most k, so broadcasting it is
    bounded by construction.
    """
    ranked = rank_clusters(cluster_means(clustered)).select(
        "cluster", F.col("mean_rapid_rate").alias("cluster_rate"), style_of_rank().alias("style")
    )
    return clustered.join(F.broadcast(ranked), "cluster", "left")


def driving_styles(profiles: DataFrame, k: int = 3, starts: int = 1, seed: int = 42) -> DataFrame:
    """Profiles with cluster, cost, cluster_rate and style added; profile columns unchanged.

    ``starts=1`` uses only the deterministic start; more starts add seeded runs.
    """
    if starts <= 1:
        centers, cost = fit_fixed_start(profiles, k)
    else:
        centers, cost = fit_best_of_starts(profiles, k, starts, seed)
    return label_styles(with_clusters(profiles, centers, cost))


# ---------------------------------------------------------------- saved styles


def fit_style_model(profiles: DataFrame, k: int = 3) -> DataFrame:
    """The driving styles of a fleet as a table: each cluster's number, style and centroid.

    Clusters without vehicles are left out.  Saved as a table, it names the vehicles of later
    runs by the same groups.
    """
    centers, cost = fit_fixed_start(profiles, k)
    schema = f"cluster int, style string, {', '.join(f'{f} double' for f in STYLE_FEATURES)}"
    if not centers:
        return profiles.sparkSession.createDataFrame([], schema)
    ranked = rank_clusters(cluster_means(with_clusters(profiles, centers, cost))).select("cluster", style_of_rank().alias("style"))
    named = [(r["cluster"], r["style"], *centers[r["cluster"]]) for r in ranked.collect()]
    return profiles.sparkSession.createDataFrame(named, schema)


def name_styles(profiles: DataFrame, model: DataFrame, name: str = "style") -> DataFrame:
    """Add the style of the nearest centroid of a saved model; the lower cluster number wins ties.

    A vehicle's style depends on its own rates alone, NULL as 0.  Without clusters it is NULL.
    """
    clusters = model.orderBy("cluster").collect()
    if not clusters:
        return profiles.withColumn(name, F.lit(None).cast("string"))
    points = {f"_p_{f}": F.coalesce(f, F.lit(0.0)) for f in STYLE_FEATURES}
    nearest = assign(list(points), [[c[f] for f in STYLE_FEATURES] for c in clusters])
    names = F.array(*[F.lit(c["style"]) for c in clusters])
    return profiles.withColumns(points).withColumn(name, F.element_at(names, nearest + 1)).drop(*points)


def style_changes(fresh: DataFrame, stored: DataFrame, model: DataFrame) -> DataFrame:
    """Fresh profiles with their style beside that of the stored profile, and how the rates moved.

    Every fresh profile has one row; a vehicle without a stored profile, or without a number,
    has no stored style.
    """
    rates = {"rapid_accel_per_trip": "rapid_rate_change", "harsh_brake_per_trip": "harsh_rate_change"}
    before = name_styles(stored, model, "stored_style").dropDuplicates(["vehicle_id"])
    before = before.select("vehicle_id", "stored_style", *[F.col(c).alias(f"stored_{c}") for c in rates])
    return name_styles(fresh, model, "fresh_style").join(before, "vehicle_id", "left").select(
        "vehicle_id",
        "stored_style",
        "fresh_style",
        (F.col("stored_style") != F.col("fresh_style")).alias("changed"),
        *[(F.col(c) - F.col(f"stored_{c}")).alias(name) for c, name in rates.items()],
    )
