"""Styles, reports and quartiles on small hand-made profiles."""

import random

import numpy as np
import pytest

from drivescope.operators import styles
from drivescope.schemas import PROFILE_SCHEMA
from tests.conftest import rows

# Three clearly separated styles; vehicle 4 has no energy, vehicle 3 no temperature.
PROFILES = [
    (1, 10, 40.0, 0, 0, 20.0, 1000.0, 0.0, 0.0),
    (2, 10, 42.0, 2, 1, 18.0, 1100.0, 0.2, 0.1),
    (3, 10, 38.0, 1, 2, None, 1200.0, 0.1, 0.2),
    (4, 10, 41.0, 0, 0, 22.0, None, 0.0, 0.0),
    (5, 10, 50.0, 30, 30, 15.0, 1300.0, 3.0, 3.0),
    (6, 10, 52.0, 32, 29, 10.0, 1400.0, 3.2, 2.9),
    (7, 10, 48.0, 28, 31, 5.0, 1500.0, 2.8, 3.1),
    (8, 10, 60.0, 80, 80, 0.0, 1550.0, 8.0, 8.0),
    (9, 10, 62.0, 82, 79, -5.0, 1650.0, 8.2, 7.9),
    (10, 10, 58.0, 78, 81, 25.0, 1750.0, 7.8, 8.1),
]
STYLE = {1: "smooth", 2: "smooth", 3: "smooth", 4: "smooth", 5: "regular", 6: "regular", 7: "regular"}


@pytest.fixture()
def profiles(spark):
    return spark.createDataFrame(PROFILES, PROFILE_SCHEMA)


def test_three_styles(spark, profiles):
    styled = styles.driving_styles(profiles)
    got = {r["vehicle_id"]: r["style"] for r in styled.collect()}
    assert got == {v: STYLE.get(v, "aggressive") for v in range(1, 11)}
    cost = styled.first()["cost"]
    assert cost == pytest.approx(0.255, abs=1e-9)


def test_one_cluster_is_smooth_and_empty_input_works(spark):
    same = [(i, 10, 40.0, 5, 5, 20.0, 100.0, 0.5, 0.5) for i in range(5)]
    styled = styles.driving_styles(spark.createDataFrame(same, PROFILE_SCHEMA))
    assert {r["style"] for r in styled.collect()} == {"smooth"}
    empty = styles.cluster_vehicles(spark.createDataFrame([], PROFILE_SCHEMA))
    assert empty.count() == 0


def lloyd_numpy(points, centers, tol=1e-9):
    centers = np.array(centers, dtype=float)
    while True:
        d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        new = np.array([points[assign == i].mean(axis=0) if (assign == i).any() else centers[i] for i in range(len(centers))])
        if np.abs(new - centers).max() <= tol:
            return assign, new
        centers = new


def test_fixed_start_kmeans_matches_brute_force(spark, sf001):
    from drivescope.plans import catalog

    sp = catalog.stored_profiles(spark, sf001)
    got = styles.cluster_vehicles(sp)
    table = [(r["rapid_accel_per_trip"], r["harsh_brake_per_trip"], r["cluster"], r["cost"]) for r in got.collect()]
    pts = np.array([(a, b) for a, b, _, _ in table])
    start = [pts.min(axis=0), pts.mean(axis=0), pts.max(axis=0)]
    assign, centers = lloyd_numpy(pts, start)
    assert [c for _, _, c, _ in table] == list(assign)
    cost = ((pts - centers[assign]) ** 2).sum()
    assert table[0][3] == pytest.approx(cost, rel=1e-9)


def test_best_of_starts_never_worse(spark, sf001):
    from drivescope.plans import catalog

    sp = catalog.stored_profiles(spark, sf001)
    fixed = styles.cluster_vehicles(sp).first()["cost"]
    best = styles.cluster_vehicles_best_of_starts(sp, starts=3)
    assert best.first()["cost"] <= fixed * (1 + 1e-9)
    assert set(r["cluster"] for r in best.collect()) <= {0, 1, 2}
