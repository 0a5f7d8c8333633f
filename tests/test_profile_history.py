"""The history equals a fresh profile of all rows received up to each day, however runs are cut."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from drivescope.operators.profiles import vehicle_profiles
from drivescope.streaming.profile_history import ProfileHistory
from tests.conftest import rows
from tests.test_incremental import SCHEMA, made_up_telemetry


def late_samples(found, vehicle, day):
    """Made-up rows as (sample, vehicle, ts, day): new samples behind one of an earlier day."""
    of_vehicle = [r for r in found if r[1] == vehicle]
    before = [r for r in of_vehicle if r[3] < day]
    latest = max((r[2] for r in before if r[2] is not None), default=None)
    known = {r[0] for r in before}
    return len({r[0] for r in of_vehicle if r[3] == day and r[0] not in known and latest is not None and r[2] is not None and r[2] < latest})


@pytest.fixture(scope="module")
def telemetry(spark):
    made_up = made_up_telemetry(seed=3, n=250)
    made_up += made_up[:20]
    made_up.append((9000, 1, 1, None, 5.0, None, None, dt.datetime(2026, 3, 12)))
    made_up.append((9001, 8, 1, 77, None, None, None, dt.datetime(2026, 3, 4)))  # a vehicle that never gets a profile
    return spark.createDataFrame(made_up, SCHEMA).cache()


@pytest.fixture(scope="module")
def expected(telemetry):
    seen = [(r["sample_id"], r["vehicle_id"], r["ts_ms"], r["received_at"].date()) for r in telemetry.collect()]
    found = []
    for day in sorted({r[3] for r in seen}):
        came = {r[1] for r in seen if r[3] == day}
        for p in vehicle_profiles(telemetry.where(F.to_date("received_at") <= F.lit(day))).collect():
            if p["vehicle_id"] in came:
                found.append((p["vehicle_id"], day, *tuple(p)[1:], late_samples(seen, p["vehicle_id"], day)))
    return sorted(found, key=str)


def table(history):
    return sorted((tuple(r) for r in history.table().collect()), key=str)


def test_one_run(spark, telemetry, expected, tmp_folder):
    history = ProfileHistory(spark, os.path.join(tmp_folder, "history"))
    assert history.table().count() == 0
    history.refresh(telemetry)
    assert table(history) == expected
    assert any(r[-1] for r in expected)


def test_runs_cut_within_days(spark, telemetry, expected, tmp_folder):
    folder = os.path.join(tmp_folder, "history")
    for end in (dt.datetime(2026, 3, 4, 11), dt.datetime(2026, 3, 7, 5), dt.datetime(2026, 4, 1)):
        ProfileHistory(spark, folder).refresh(telemetry.where(F.col("received_at") <= F.lit(end)))
    assert table(ProfileHistory(spark, folder)) == expected


def test_rows_for_recorded_days_come_later(spark, telemetry, expected, tmp_folder):
    history = ProfileHistory(spark, os.path.join(tmp_folder, "history"))
    odd = F.col("sample_id") % 2 == 1
    history.add(telemetry.where(odd))
    history.add(telemetry.where(~odd))
    history.add(telemetry.where("vehicle_id = 2").limit(0))
    assert table(history) == expected
    last = {r[0]: r[2:-1] for r in sorted(expected, key=lambda r: r[1])}
    assert last == {r[0]: r[1:] for r in rows(vehicle_profiles(telemetry))}
