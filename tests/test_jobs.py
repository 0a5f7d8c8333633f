"""Whole jobs over small made-up tables, against rows worked out by hand."""


import pytest

from drivescope.operators import energy_model
from drivescope.plans import catalog
from drivescope.schemas import PROFILE_SCHEMA
from drivescope.streaming import pipelines
from tests.conftest import rows
from tests.test_csv import HEADER, write
from tests.test_incremental import SCHEMA
from tests.test_reports import PROFILES
from tests.test_scenarios import CASES, SCENARIO

# Per vehicle, speed by second and trip: 1 drives evenly, 2 speeds up hard once, 3 once in each of three seconds.
DRIVES = {
    (1, 1): [30, 30, 30, 30], (1, 2): [40, 40], (2, 1): [0, 20, 20, 20], (2, 2): [5, 5],
    (3, 1): [0, 20, 40, 60], (4, None): [10, 10],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    samples = [(v, t, s, speed) for (v, t), speeds in DRIVES.items() for s, speed in enumerate(speeds)]
    made_up = [(i, v, t, s * 1000, float(speed), 10.0, 4.0, None) for i, (v, t, s, speed) in enumerate(samples)]
    spark.createDataFrame(made_up, SCHEMA).write.parquet(f"{folder}/telemetry.parquet")
    spark.createDataFrame(PROFILES, PROFILE_SCHEMA).write.parquet(f"{folder}/stored_profiles.parquet")
    spark.createDataFrame([c[:6] for c in CASES], SCENARIO).write.parquet(f"{folder}/scenarios.parquet")
    return folder


@pytest.fixture(autouse=True)
def small_model(monkeypatch):
    monkeypatch.setattr(energy_model, "fitted_model", lambda fleet: energy_model.train_energy_model(fleet, trees=3))


def test_approximate_trip_counts(spark, tables):
    assert rows(catalog.approx_vehicle_trip_counts(spark, tables)) == [(1, 2), (2, 2), (3, 1), (4, 0)]


def test_styles_from_samples(spark, tables):
    found = {r["vehicle_id"]: (r["total_trips"], r["rapid_accel_per_trip"], r["style"]) for r in catalog.telemetry_style_job(spark, tables).collect()}
    assert found == {1: (2, 0.0, "smooth"), 2: (2, 0.5, "regular"), 3: (1, 3.0, "aggressive"), 4: (0, None, "smooth")}


def test_style_reports(spark, tables):
    report = {r["style"]: r for r in catalog.style_comparison_job(spark, tables).collect()}
    assert {s: (r["vehicles"], r["share_pct"], r["mean_energy"]) for s, r in report.items()} == {
        "smooth": (4, 40.0, 110.0), "regular": (3, 30.0, 140.0), "aggressive": (3, 30.0, 165.0),
    }
    quartiles = {r["style"]: (r["values"], r["q1"], r["median"], r["q3"]) for r in catalog.approx_style_energy_quartiles(spark, tables).collect()}
    assert quartiles == {"smooth": (3, 100.0, 110.0, 120.0), "regular": (3, 130.0, 140.0, 150.0), "aggressive": (3, 155.0, 165.0, 175.0)}


def test_energy_model_of_fresh_profiles(spark, tables):
    """Vehicles 1 and 2 have four kept samples in two trips, vehicle 3 three in one, 4 g/s each."""
    measured = {1: 8.0, 2: 8.0, 3: 12.0}
    trained = {r["vehicle_id"]: r for r in catalog.telemetry_energy_model_job(spark, tables).collect()}
    assert {v: r["energy_per_trip"] for v, r in trained.items()} == measured | {4: 0.0}
    assert trained[4]["predicted_energy"] < trained[1]["predicted_energy"] < trained[3]["predicted_energy"]
    scored = {r["vehicle_id"]: r for r in catalog.profile_energy_scores(spark, tables).collect()}
    assert {v: r["energy_per_trip"] for v, r in scored.items()} == measured | {4: None}
    assert all(0 <= r["predicted_energy"] <= 175 for r in scored.values())


def assessed(found):
    return {r["scenario_id"]: (r["kwh_per_100km"], r["cost_per_100km"]) for r in found}


def test_scenarios_in_batch_and_stream(spark, tables, tmp_folder):
    batch = catalog.scenario_assessment_job(spark, tables).collect()
    assert assessed(batch) == {c[0]: pytest.approx(c[6:]) if c[6] else (None, None) for c in CASES}
    table = catalog.scenario_table(spark, tables)
    table.coalesce(1).write.parquet(f"{tmp_folder}/in/a")
    model = energy_model.fitted_model(catalog.stored_profiles(spark, tables))
    for _ in range(2):  # the second run finds nothing new
        source = pipelines.scenario_stream(spark, f"{tmp_folder}/in", table.schema)
        stream = pipelines.score_scenario_stream(spark, source, model, f"{tmp_folder}/scored", f"{tmp_folder}/progress")
    assert rows(stream) == sorted((tuple(r) for r in batch), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_csv_files_as_a_stream(spark, tmp_folder):
    folder = f"{tmp_folder}/in"
    write(folder, "a.csv", HEADER + "\n1,7,1,0,0,0,10,1,0,5\n1,7,1,1000,0,0,30,2,0,6\n")
    write(folder, "deep/b.csv", "Trip,VehId,Timestampms,Vehicle_Speed_km_per_h\n1,7,2000,30\n")
    write(folder, "c.txt", HEADER + "\n1,9,1,0,0,0,10,1,0,5\n")
    run = lambda: (
        rows(pipelines.ingest_csv_stream(spark, folder, f"{tmp_folder}/table", f"{tmp_folder}/p1")),
        rows(pipelines.stream_csv_profiles(spark, folder, f"{tmp_folder}/state", f"{tmp_folder}/p2")),
    )
    first = [("a.csv", 2, 7, 1, 0, 10.0, 5.0, 1.0), ("a.csv", 3, 7, 1, 1000, 30.0, 6.0, 2.0), ("deep/b.csv", 2, 7, 1, 2000, 30.0, None, None)]
    assert run() == (first, [(7, 1, 30.0, 1, 0, 6.0, 2.0, 1.0, 0.0)])
    write(folder, "late.csv", HEADER + "\n1,7,1,3000,0,0,0,1,0,6\n")
    records, found = run()
    assert len(records) == 4 and found == [(7, 1, 20.0, 1, 1, 6.0, 3.0, 1.0, 1.0)]
