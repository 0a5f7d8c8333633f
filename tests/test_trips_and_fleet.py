"""Trips, places, saved styles, held-out errors and the fleet refresh on small made-up input."""

import os

import pytest
from pyspark.sql import functions as F

from drivescope.operators import energy_model, profiles, steps, styles, trips
from drivescope.plans import fleet_refresh
from drivescope.schemas import PROFILE_SCHEMA
from tests.conftest import rows
from tests.test_csv import HEADER, write
from tests.test_incremental import SCHEMA
from tests.test_reports import PROFILES


def telemetry(spark, readings):
    """Made-up samples from (vehicle, trip, second, speed, air flow)."""
    made_up = [(i, v, t, int(s * 1000), speed, 24.0, maf) for i, (v, t, s, speed, maf) in enumerate(readings)]
    return spark.createDataFrame([(*r, None) for r in made_up], SCHEMA)


def test_air_per_kilometre_weighs_each_step_by_its_length(spark):
    drive = [(1, 1, 0, 0.0, 1.0), (1, 1, 10, 36.0, 2.0), (1, 1, 30, 72.0, None), (1, 2, 0, 9.0, 9.0), (2, 1, 0, 5.0, None), (2, 1, 60, 60.0, None)]
    totals = profiles.step_partials(steps.flagged_steps(telemetry(spark, drive)), steps.KEYS, more=trips.distance_and_air())
    styled = spark.createDataFrame([(1, "smooth"), (2, "regular")], "vehicle_id long, style string")
    found = {r["style"]: r for r in trips.style_energy_per_km(styled, totals).collect()}
    # Vehicle 1: 36 km/h for 10 s with 2 g/s, then 72 km/h for 20 s without a reading.
    assert found["smooth"]["distance_km"] == pytest.approx(0.1 + 0.4)
    assert found["smooth"]["air_g"] == pytest.approx(20.0)
    assert found["smooth"]["air_g_per_km"] == pytest.approx(200.0)
    assert found["regular"]["distance_km"] == pytest.approx(1.0)
    assert (found["regular"]["air_g"], found["regular"]["air_g_per_km"], found["regular"]["vehicles"]) == (None, None, 1)


def test_range_that_a_trip_leaves(spark):
    habits = spark.createDataFrame([(1, 1.0), (2, 0.0), (2, 0.0), (4, None), (None, 1.0)], "vehicle_id long, rapid_accel_per_trip double")
    conditions = [(1, 1, 40.0, 20.0), (2, 1, 60.0, 24.0), (3, 1, 60.0, 24.0), (4, 1, 60.0, 24.0), (None, 1, 60.0, 24.0), (1, None, 60.0, None)]
    found = trips.trip_range(spark.createDataFrame(conditions, "vehicle_id long, trip_id long, avg_speed_kmh double, avg_out_temp double"), habits)
    got = {(r["vehicle_id"], r["trip_id"]): (r["kwh_per_100km"], r["range_factor"]) for r in found.collect()}
    assert got.pop((1, 1)) == pytest.approx((17.1, 0.847953), abs=1e-6)
    assert got.pop((2, 1)) == (14.5, 1.0)
    assert set(got.values()) == {(None, None)} and len(got) == 4


def test_saved_styles_name_each_vehicle_by_its_own_rates(spark, tmp_folder):
    fleet = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    styles.fit_style_model(fleet).write.parquet(f"{tmp_folder}/styles")
    model = spark.read.parquet(f"{tmp_folder}/styles")
    assert rows(styles.name_styles(fleet, model).select("vehicle_id", "style")) == rows(styles.driving_styles(fleet).select("vehicle_id", "style"))

    rate = lambda v, rapid, harsh: (v, 1, 1.0, 0, 0, None, None, rapid, harsh)
    fresh = [rate(1, 8.0, 8.0), rate(5, 3.5, 3.0), rate(99, 0.0, 0.0), rate(None, None, None)]
    found = {r["vehicle_id"]: tuple(r)[1:] for r in styles.style_changes(spark.createDataFrame(fresh, PROFILE_SCHEMA), fleet, model).collect()}
    assert found == {
        1: ("smooth", "aggressive", True, 8.0, 8.0),
        5: ("regular", "regular", False, 0.5, 0.0),
        99: (None, "smooth", None, None, None),
        None: (None, "smooth", None, None, None),
    }
    alone = styles.style_changes(spark.createDataFrame(fresh[:1], PROFILE_SCHEMA), fleet, model)
    assert tuple(alone.first())[1:] == found[1]
    nobody = styles.fit_style_model(fleet.limit(0))
    assert styles.name_styles(fleet, nobody).where("style is not null").count() == 0


def test_held_out_errors(spark):
    made_up = [(None if i == 40 else i, 10, float(i % 9), 0, 0, 1.0, 100.0 * (i % 9), 0.0, 0.0) for i in range(60) if i % 5 != 3]
    fleet = spark.createDataFrame(made_up, PROFILE_SCHEMA)
    predictions = energy_model.held_out_predictions(fleet, trees=3).cache()
    found = {r["fold"]: r.asDict() for r in energy_model.fold_errors(predictions).collect()}
    assert sorted(found) == [0, 1, 2, 4]
    label = lambda r: r[6] / 10
    for fold, row in found.items():
        inside = [r for r in made_up if (r[0] or 0) % 5 == fold]
        outside = [label(r) for r in made_up if (r[0] or 0) % 5 != fold]
        mean = sum(outside) / len(outside)
        assert (row["train_rows"], row["test_rows"]) == (len(outside), len(inside))
        assert row["test_baseline_rmse"] == pytest.approx((sum((label(r) - mean) ** 2 for r in inside) / len(inside)) ** 0.5)
        assert row["train_rmse"] <= row["train_baseline_rmse"]

    # Other labels inside fold 1 leave its model as it was.
    changed = fleet.withColumn("total_energy_proxy", F.when(F.col("vehicle_id") % 5 == 1, 7.0).otherwise(F.col("total_energy_proxy")))
    again = energy_model.held_out_predictions(changed, trees=3)
    of_fold = lambda p: rows(p.where("model = 1").select("vehicle_id", "predicted_energy"))
    assert of_fold(again) == of_fold(predictions)

    one_fold = energy_model.fold_errors(energy_model.held_out_predictions(fleet.where("vehicle_id = 5"))).first()
    assert tuple(one_fold) == (0, 0, 1, None, None, None, None)
    assert energy_model.held_out_predictions(fleet.limit(0)).count() == 0


def test_refresh_replaces_all_outputs(spark, tmp_folder, monkeypatch):
    """Made-up uploads: three vehicles of different temper, then other files in their place."""
    monkeypatch.setattr(energy_model, "fitted_model", lambda fleet: energy_model.train_energy_model(fleet, trees=2))

    def drive(vehicle, every):
        """Twenty seconds with a jump of speed in one second of every few."""
        return "\n".join(f"1,{vehicle},1,{i * 1000},0,0,{30 + 40 * (i % every == every - 1)},2,0,5" for i in range(20))

    first, second, out = (os.path.join(tmp_folder, n) for n in ("first", "second", "out"))
    for i, every in enumerate((99, 6, 2)):
        write(first, f"deep/{i}.csv", HEADER + "\n" + drive(i, every))
    write(first, "short.csv", "VehId,Trip\n1,1\n")
    write(first, "other.txt", HEADER + "\n" + drive(77, 99))
    found = rows(fleet_refresh.refresh_fleet(spark, first, out).select("vehicle_id", "total_trips", "style"))
    assert found == [(0, 1, "smooth"), (1, 1, "regular"), (2, 1, "aggressive")]
    assert [r["file_name"] for r in spark.read.parquet(f"{out}/incomplete-files").collect()] == ["short.csv"]

    again = fleet_refresh.refresh_fleet(spark, first, out)
    assert rows(again.select("vehicle_id", "total_trips", "style")) == found

    write(second, "a.csv", HEADER + "\n" + drive(5, 99))
    assert rows(fleet_refresh.refresh_fleet(spark, second, out).select("vehicle_id", "predicted_energy")) == [(5, 38.0)]
    for name in ("profiles", "styles"):
        assert [r["vehicle_id"] for r in spark.read.parquet(f"{out}/{name}").collect()] == [5]
    with pytest.raises(ValueError):
        write(tmp_folder, "none/x.csv", HEADER)
        fleet_refresh.refresh_fleet(spark, os.path.join(tmp_folder, "none"), out)
    assert spark.read.parquet(f"{out}/profiles").count() == 1
