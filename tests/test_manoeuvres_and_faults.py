"""Manoeuvres, recovered trips, stuck speeds and the formula's weights on small made-up drives."""

import pytest
from pyspark.sql import functions as F

from drivescope.operators import formula_fit, lost_trips, manoeuvres, profiles, speed_faults, steps
from tests.conftest import rows
from tests.test_incremental import SCHEMA, made_up_telemetry


def drive(spark, readings):
    """Made-up samples from (vehicle, trip, second, speed)."""
    return spark.createDataFrame([(i, v, t, int(s * 1000), speed, None, None, None) for i, (v, t, s, speed) in enumerate(readings)], SCHEMA)


def test_a_long_braking_is_one_manoeuvre_also_over_bucket_edges(spark):
    # 36 km/h less each second, then an even stretch and two accelerations with a long gap between.
    braking = [(None, None, s, 360.0 - 36 * s) for s in range(11)]
    after = [(None, None, 11, 0.0), (None, None, 12, 36.0), (None, None, 300, 36.0), (None, None, 301, 90.0)]
    flagged = steps.flagged_steps(drive(spark, braking + after))
    expected = [
        ("harsh_brake", 0, 10_000, 360.0, 0.0, 10, -10.0),
        ("rapid_accel", 11_000, 12_000, 0.0, 36.0, 1, 10.0),
        ("rapid_accel", 300_000, 301_000, 36.0, 90.0, 1, 15.0),
    ]
    for bucket_ms in (600_000, 3000, 1000):
        found = manoeuvres.driving_manoeuvres(flagged, bucket_ms).orderBy("start_ts_ms").collect()
        assert [tuple(r)[2:] for r in found] == expected


def test_manoeuvres_add_up_to_the_events_of_the_profiles(spark):
    telemetry = spark.createDataFrame(made_up_telemetry(), SCHEMA)
    found = manoeuvres.driving_manoeuvres(steps.flagged_steps(telemetry), 2000)
    sums = [F.coalesce(F.sum(F.when(F.col("event_type") == t, F.col("samples"))), F.lit(0)) for t in ("rapid_accel", "harsh_brake")]
    events = profiles.vehicle_event_counts(telemetry).where("rapid_accel_count + harsh_brake_count > 0")
    assert rows(found.groupBy("vehicle_id").agg(*sums)) == rows(events)


def test_vehicles_that_stand_still_have_no_risk(spark):
    totals = [(1, 10.0, 1, 1), (2, 30.0, 0, 2), (3, 0.0, 4, 0), (4, 60.0, 0, 0)]
    found = manoeuvres.relative_risk(spark.createDataFrame(totals, "vehicle_id long, distance_km double, rapid_accels long, harsh_brakes long"))
    got = {r.vehicle_id: (r.per_100km, r.relative_risk and round(r.relative_risk, 6), r.lower_pct and round(r.lower_pct, 4)) for r in found.collect()}
    assert got == {1: (20.0, 5.0, 66.6667), 2: (6.67, 1.666667, 33.3333), 3: (None, None, None), 4: (0.0, 0.0, 0.0)}


def test_recovered_trips_get_ids_of_their_own(spark, tmp_folder):
    telemetry = drive(spark, [(1, None, 0, 10.0), (1, None, 1800, 10.0), (1, None, 3601, 10.0), (1, 7, 1900, 10.0), (2, None, 0, None), (None, None, 0, 5.0)])
    parts = lost_trips.trip_parts(telemetry)
    found = lost_trips.recovered_trips(telemetry, parts)
    assert [tuple(r)[:5] for r in found.orderBy("trip_no").collect()] == [(1, 1, 0, 1_800_000, 2), (1, 2, 3_601_000, 3_601_000, 1)]
    lost_trips.new_trip_ids(found, telemetry).write.parquet(f"{tmp_folder}/ids")
    whole = lost_trips.with_recovered_trips(telemetry, parts, spark.read.parquet(f"{tmp_folder}/ids"))
    ids = {r.sample_id: r.trip_id for r in whole.collect()}
    assert whole.columns and len(ids) == 6 and ids[0] == ids[1] != ids[2]
    assert min(ids[0], ids[2]) > 7 and (ids[3], ids[4], ids[5]) == (7, None, None)


def test_stuck_speeds_make_a_vehicle_look_aggressive(spark):
    calm = [(v, 1, s, 50.0) for v in (1, 2, 3) for s in range(0, 60, 2)]
    stuck = [(1, 1, 21, 255.0), (1, 1, 31, 255.0), (4, 1, 0, 255.0), (4, 1, 1, 255.0)]
    telemetry = drive(spark, calm + stuck)
    clean = telemetry.where(~speed_faults.is_stuck())
    found = speed_faults.effect_of_stuck_readings(
        telemetry.where(speed_faults.is_stuck()), profiles.vehicle_profiles(telemetry), profiles.vehicle_profiles(clean)
    )
    got = {r.vehicle_id: tuple(r)[1:4] for r in found.collect()}
    assert got == {1: (2, 4, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (2, 0, None)}
    assert {r.vehicle_id for r in found.where("clean_style is null").collect()} == {4}


def test_weights_behind_made_up_trips(spark):
    weights = (100.0, 2.0, 5.0, -1.5)
    trips = []
    for i in range(12):
        v, r, t, km = 30.0 + 7 * i, i * i % 5, 20.0 + 3 * (i % 4), 1.0 + i
        per_km = sum(w * x for w, x in zip(weights, (1, abs(v - 60), r, abs(t - 24))))
        trips.append((v, t, r, km, km * per_km))
    schema = "v double, t double, r long, km double, air double"
    found = formula_fit.fit_formula(spark.createDataFrame(trips, schema)).collect()
    assert [r.term for r in found] == ["base", "speed", "rapid_accel", "temperature"]
    assert [r.weight for r in found] == pytest.approx(weights)
    assert [r.relative_weight for r in found] == pytest.approx([w / 100 for w in weights])
    assert [round(r.formula_relative_weight * 14.5, 9) for r in found] == [14.5, 0.05, 0.8, 0.2] and found[0].trips == 12
    for few in (trips[:3], []):
        found = formula_fit.fit_formula(spark.createDataFrame(few, schema)).collect()
        assert {(r.weight, r.relative_weight, r.trips) for r in found} == {(None, None, len(few))}


def test_trips_that_can_be_measured(spark):
    # Vehicle 1 drives 36 km/h for 10 s with an air reading, then for 10 s without one.
    made_up = [(0, 1, 1, 0, 0.0, 20.0, 1.0, None), (1, 1, 1, 10_000, 36.0, 20.0, 2.0, None), (2, 1, 1, 20_000, 36.0, 22.0, None, None)]
    made_up += [(3, 1, None, 0, 9.0, 20.0, 1.0, None), (4, 1, None, 9000, 9.0, 20.0, 1.0, None), (5, 2, 1, 0, 9.0, None, 1.0, None), (6, 2, 1, 9000, 9.0, None, 1.0, None)]
    found = formula_fit.trip_conditions(steps.flagged_steps(spark.createDataFrame(made_up, SCHEMA))).collect()
    assert [tuple(r) for r in found] == [(1, 1, 36.0, 21.0, 0, pytest.approx(0.1), 20.0)]
