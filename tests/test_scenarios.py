"""What-if formula, input checks and the energy model."""

import math

import pytest
from pyspark.sql import functions as F

from drivescope.operators import energy_model, scenarios
from drivescope.plans import catalog

SCENARIO = "scenario_id bigint, channel string, avg_speed_kmh double, rapid_accel_per_trip double, harsh_brake_per_trip double, avg_out_temp double"

CASES = [
    (1, "dashboard", 40.0, 1.0, 1.0, 20.0, 17.1, 13.68),  # defaults
    (2, "dashboard", 40.0, 1.0, 10.0, 20.0, 17.1, 13.68),  # braking has no effect
    (3, "dashboard", 60.0, 0.0, 0.0, 24.0, 14.5, 11.6),  # minimum
    (4, "dashboard", 0.0, 10.0, 10.0, -10.0, 32.3, 25.84),  # maximum in the slider ranges
    (5, "api", 120.0, 10.0, 10.0, 40.0, 28.7, 22.96),  # upper corner
    (6, "api", None, 1.0, 1.0, 20.0, None, None),  # missing input
    (7, "batch", 200.0, -1.0, float("nan"), 20.0, 21.5, 17.2),  # out of range, never clamped
]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame([c[:6] for c in CASES], SCENARIO)


def test_formula_cases(spark, table):
    got = {r[0]: r for r in scenarios.assess_formula(table).collect()}
    for sid, *_, kwh, cost in CASES:
        if kwh is None:
            assert got[sid]["kwh_per_100km"] is None and got[sid]["cost_per_100km"] is None
        else:
            assert got[sid]["kwh_per_100km"] == pytest.approx(kwh, abs=1e-9)
            assert got[sid]["cost_per_100km"] == pytest.approx(cost, abs=1e-9)


def test_range_check(spark, table):
    got = {r[0]: r for r in scenarios.scenario_range_check(table).collect()}
    assert got[1]["is_default"] and got[1]["in_range"] and got[1]["null_inputs"] == 0
    assert not got[2]["is_default"] and got[2]["in_range"]
    assert got[6]["null_inputs"] == 1 and not got[6]["in_range"]
    assert got[7]["null_inputs"] == 1 and not got[7]["in_range"]
    assert got[5]["in_range"]


@pytest.fixture(scope="module")
def model_and_profiles(spark, sf001):
    sp = catalog.stored_profiles(spark, sf001)
    return energy_model.fitted_model(sp), sp


def test_model_beats_the_mean(model_and_profiles):
    model, sp = model_and_profiles
    report = energy_model.fit_report(model, sp).first()
    assert report["rows_used"] == sp.count()
    assert math.isfinite(report["training_rmse"])
    assert report["training_rmse"] < report["baseline_rmse"]


def test_model_round_trip_and_range(spark, model_and_profiles, tmp_folder, sf001):
    model, sp = model_and_profiles
    path = f"{tmp_folder}/model"
    energy_model.save_model(model, path)
    energy_model.save_model(model, path)
    loaded = energy_model.load_model(path)
    sc = catalog.scenario_table(spark, sf001)
    a = energy_model.predict_energy(model, sc).withColumnRenamed("predicted_energy", "a")
    b = energy_model.predict_energy(loaded, sc).withColumnRenamed("predicted_energy", "b")
    joined = a.join(b, "scenario_id")
    assert joined.count() == sc.count()
    assert joined.where(F.col("a") != F.col("b")).count() == 0
    lo, hi = energy_model.leaf_sum_range(model)
    out = joined.agg(F.min("a"), F.max("a")).first()
    assert lo - 1e-9 <= out[0] and out[1] <= hi + 1e-9


def test_training_rows_fill_missing_with_zero(spark):
    from drivescope.operators import stored
    from drivescope.schemas import PROFILE_SCHEMA

    df = spark.createDataFrame(
        [(3, 10, 38.0, 1, 2, None, 1200.0, 0.1, 0.2), (4, 0, 41.0, 0, 0, 22.0, None, None, None), (None, 2, 1.0, 0, 0, 1.0, 5.0, 0.0, 0.0)],
        PROFILE_SCHEMA,
    )
    got = {r["vehicle_id"]: r for r in stored.training_set(df).collect()}
    assert got[3]["avg_out_temp"] == 0.0 and got[3]["label"] == 120.0
    assert got[4]["label"] == 0.0 and got[4]["rapid_accel_per_trip"] == 0.0
    assert got[None]["label"] == 2.5


def test_new_rows_at_an_old_path_give_a_new_model(spark, sf0001, tmp_folder, monkeypatch):
    monkeypatch.setattr(energy_model, "train_energy_model", lambda profiles: object())
    monkeypatch.setattr(energy_model, "_FITTED", {})
    path = tmp_folder + "/profiles"
    catalog.stored_profiles(spark, sf0001).write.parquet(path)
    first = energy_model.fitted_model(spark.read.parquet(path))
    assert energy_model.fitted_model(spark.read.parquet(path)) is first
    changed = catalog.stored_profiles(spark, sf0001).withColumn("total_energy_proxy", F.col("total_energy_proxy") * 2)
    changed.write.mode("overwrite").parquet(path)
    assert energy_model.fitted_model(spark.read.parquet(path)) is not first


def test_a_large_fleet_is_fitted_on_every_core():
    assert [energy_model.fit_partitions(n, 12) for n in (0, 500, 20_000, 50_000, 500_000, 3_000_000)] == [1, 1, 1, 3, 12, 15]


def test_fitting_stores_no_tree_nodes_of_rows():
    """Storing them took half the time of a fit; the trees are the same without."""
    assert energy_model.energy_pipeline().getStages()[1].getCacheNodeIds() is False
