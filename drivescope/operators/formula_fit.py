"""The consumption formula's weights, fitted to measured trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescope.operators.steps import KEYS
from drivescope.schemas import ACCEL_PENALTY, BASE_KWH_PER_100KM, SPEED_OPTIMUM_KMH, SPEED_PENALTY, TEMP_OPTIMUM_C, TEMP_PENALTY

FORMULA = {"base": BASE_KWH_PER_100KM, "speed": SPEED_PENALTY, "rapid_accel": ACCEL_PENALTY, "temperature": TEMP_PENALTY}


def trip_conditions(flagged: DataFrame) -> DataFrame:
    """Means, rapid accelerations, kilometres and grams of air of each keyed trip.

    Distance and air count over kept steps with an air-flow reading only."""
    measured = F.col("maf_gps").isNotNull()
    km = F.when(measured, F.col("speed_kmh") * F.col("delta_t_sec") / F.lit(3600.0))
    trips = flagged.where("vehicle_id is not null and trip_id is not null").groupBy(*KEYS).agg(
        F.avg("speed_kmh").alias("v"),
        F.avg("out_temp_c").alias("t"),
        F.sum("is_rapid_accel").alias("r"),
        F.sum(km).alias("km"),
        F.sum(F.col("maf_gps") * F.col("delta_t_sec")).alias("air"),
    )
    return trips.where("t is not null and km > 0")


def fit_formula(trips: DataFrame) -> DataFrame:
    """Weights of the formula's terms for air per kilometre, beside those it is used with.

    Least squares, each trip weighing its kilometres.  Only sums of products leave the
    executors.  Without a unique solution the fitted columns are NULL.  Relative weights
    are shares of the base, so that the formula's own unit doesn't matter.
    """
    x = [F.lit(1.0), F.abs(F.col("v") - SPEED_OPTIMUM_KMH), F.col("r").cast("double"), F.abs(F.col("t") - TEMP_OPTIMUM_C)]
    products = [F.sum(F.col("km") * a * b) for a in x for b in x] + [F.sum(F.col("air") * a) for a in x]
    n, *sums = trips.agg(F.count(F.lit(1)), *products).first()
    weights: list[float | None] = [None] * len(x)
    if n:
        squares, target = np.array(sums[:16]).reshape(4, 4), np.array(sums[16:])
        # Columns of like size, so that the rank doesn't depend on units.
        size = np.sqrt(np.diag(squares))
        if size.all() and np.linalg.matrix_rank(squares / np.outer(size, size), tol=1e-10, hermitian=True) == 4:
            weights = (np.linalg.solve(squares / np.outer(size, size), target / size) / size).tolist()
    share = lambda w: w / weights[0] if weights[0] else None
    rows = [(term, w, share(w), used / BASE_KWH_PER_100KM, n) for (term, used), w in zip(FORMULA.items(), weights)]
    return trips.sparkSession.createDataFrame(
        rows, "term string, weight double, relative_weight double, formula_relative_weight double, trips bigint"
    )
