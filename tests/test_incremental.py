"""Incremental and streaming profiles equal the batch job for any arrival order."""

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from drivescope.operators import profiles, steps
from drivescope.streaming import pipelines
from drivescope.streaming.profile_state import ProfileState, incremental_profiles
from tests.conftest import rows

SCHEMA = (
    "sample_id bigint, vehicle_id bigint, trip_id bigint, ts_ms bigint, speed_kmh double, "
    "out_temp_c double, maf_gps double, received_at timestamp_ntz"
)


def made_up_telemetry(seed=7, n=600):
    """Invented samples: three vehicles, one with unkeyed trips, late and repeated uploads."""
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    out = []
    for i in range(n):
        v = rnd.choice([1, 2, 3, None])
        trip = None if v == 3 else rnd.randint(1, 4)
        ts = rnd.randint(0, 20) * 500 + (trip or 0) * 7_200_000 + rnd.choice([0, 3_600_000])
        speed = None if rnd.random() < 0.05 else float(rnd.randint(0, 60))
        recv = base + dt.timedelta(hours=rnd.randint(0, 240))
        out.append((i, v, trip, ts, speed, float(rnd.randint(-5, 30)), float(rnd.randint(0, 9)), recv))
        if rnd.random() < 0.05:  # the same sample delivered again later
            out.append((i, v, trip, ts, speed, out[-1][5], out[-1][6], recv + dt.timedelta(days=3)))
    return out


@pytest.fixture()
def telemetry(spark):
    return spark.createDataFrame(made_up_telemetry(), SCHEMA)


@pytest.mark.parametrize("every_hours", [24, 61])
def test_incremental_equals_batch(spark, telemetry, tmp_folder, every_hours):
    batch = rows(profiles.vehicle_profiles(telemetry))
    start = dt.datetime(2026, 3, 2)
    cuts = [start + dt.timedelta(hours=h) for h in range(every_hours, 14 * 24, every_hours)]
    got = rows(incremental_profiles(spark, telemetry, os.path.join(tmp_folder, "state"), cuts))
    assert got == batch
    # Rerunning the same batches changes nothing.
    again = rows(incremental_profiles(spark, telemetry, os.path.join(tmp_folder, "state"), cuts))
    assert again == batch


@pytest.mark.parametrize("with_events", [False, True])
def test_steps_are_stored_only_for_events(spark, telemetry, tmp_folder, with_events):
    state = ProfileState(spark, os.path.join(tmp_folder, "state"), with_events=with_events)
    state.apply(telemetry)
    assert ("flagged" in os.listdir(os.path.join(tmp_folder, "state", "work", "batch=0"))) == with_events
    assert rows(state.profiles()) == rows(profiles.vehicle_profiles(telemetry))


def test_stored_steps_grow_with_events_not_samples(spark, tmp_folder):
    # Invented drive: 2,000 even samples within ten-minute units, then one hard brake.
    rows_in = [(i, 1, 1, i * 1000, 50.0, 10.0, 5.0, dt.datetime(2026, 3, 2)) for i in range(2000)]
    rows_in.append((2000, 1, 1, 2_000_000, 10.0, 10.0, 5.0, dt.datetime(2026, 3, 2)))
    drive = spark.createDataFrame(rows_in, SCHEMA)
    state = ProfileState(spark, os.path.join(tmp_folder, "state"), with_events=True)
    state.apply(drive)
    # Four units, and the one event.
    assert spark.read.parquet(os.path.join(tmp_folder, "state", "work", "batch=0", "flagged")).count() == 5
    assert rows(state.profiles()) == rows(profiles.vehicle_profiles(drive))
    assert rows(state.events().drop("_bucket")) == rows(steps.driving_event_steps(drive))


def test_stream_with_restart_equals_batch(spark, telemetry, tmp_folder):
    arrivals = os.path.join(tmp_folder, "arrivals")
    day = F.date_format("received_at", "yyyyMMdd")
    telemetry.withColumn("_day", day).repartition("_day").write.partitionBy("_day").parquet(arrivals)
    state_dir, ckpt = os.path.join(tmp_folder, "state"), os.path.join(tmp_folder, "ckpt")
    source = pipelines.telemetry_stream(spark, arrivals, telemetry.schema, files_per_batch=1)
    # First run: stop the query after a few micro-batches.
    state = ProfileState(spark, state_dir, with_events=True)
    query = (
        source.writeStream.foreachBatch(lambda df, i: state.apply(df, i, ckpt))
        .option("checkpointLocation", ckpt)
        .trigger(processingTime="0 seconds")
        .start()
    )
    deadline = time.time() + 300
    while len(state.committed()) < 3 and time.time() < deadline:
        time.sleep(0.5)
    query.stop()
    assert 3 <= len(state.committed())
    # Restart from the same checkpoint and read everything that is left.
    state = pipelines.stream_profiles(spark, source, state_dir, ckpt, with_events=True)
    assert rows(state.profiles()) == rows(profiles.vehicle_profiles(telemetry))
    assert rows(state.events().drop("_bucket")) == rows(steps.driving_event_steps(telemetry))


def test_state_records_round_trip_through_the_file_system(spark, tmp_folder):
    from drivescope.session import list_names, path_exists, read_text, write_text

    folder = os.path.join(tmp_folder, "log")
    assert list_names(spark, folder) == []
    assert not path_exists(spark, os.path.join(folder, "0.json"))
    write_text(spark, os.path.join(folder, "0.json"), '{"rows": 3}\nsecond line')
    write_text(spark, os.path.join(folder, "0.json"), '{"rows": 4}\nsecond line')
    assert path_exists(spark, os.path.join(folder, "0.json"))
    assert read_text(spark, os.path.join(folder, "0.json")) == '{"rows": 4}\nsecond line'
    assert [n for n in list_names(spark, folder) if n.endswith(".json")] == ["0.json"]


def test_committed_batches_are_skipped(spark, tmp_folder):
    rows_df = spark.createDataFrame(
        [
            (1, 1, 1, 1_000, 10.0, 5.0, 1.0, dt.datetime(2024, 1, 1)),
            (2, 1, 1, 2_000, 20.0, 5.0, 1.0, dt.datetime(2024, 1, 1)),
        ],
        "sample_id bigint, vehicle_id bigint, trip_id bigint, ts_ms bigint, speed_kmh double, "
        "out_temp_c double, maf_gps double, received_at timestamp",
    )
    state = ProfileState(spark, os.path.join(tmp_folder, "state"))
    assert state.apply(rows_df, 0) is True
    assert state.committed() == [0]
    assert state.apply(rows_df, 0) is False
    (profile,) = state.profiles().collect()
    assert (profile["vehicle_id"], profile["total_trips"], profile["avg_speed_kmh"]) == (1, 1, 20.0)


def test_refresh_after_more_rows_arrived(spark, telemetry, tmp_folder):
    """The second refresh finds rows of the first one's last interval, and of its very last moment."""
    state = os.path.join(tmp_folder, "state")
    cuts = [dt.datetime(2026, 3, 5)]
    last = telemetry.where("received_at < timestamp_ntz '2026-03-10'").agg(F.max("received_at")).first()[0]
    early = (F.col("received_at") < last) | ((F.col("received_at") == last) & (F.col("sample_id") % 2 == 0))
    for part in (telemetry.where(early), telemetry):
        assert rows(incremental_profiles(spark, part, state, cuts)) == rows(profiles.vehicle_profiles(part))


def test_new_stream_on_an_old_state(spark, telemetry, tmp_folder):
    """Batch numbers of another source don't hide its rows."""
    state = ProfileState(spark, os.path.join(tmp_folder, "state"))
    half = F.col("sample_id") % 2 == 0
    assert state.apply(telemetry.where(half), 0, "one") and state.apply(telemetry.where(~half), 0, "two")
    assert not state.apply(telemetry, 0, "one")
    assert rows(state.profiles()) == rows(profiles.vehicle_profiles(telemetry))


def test_file_with_an_old_modification_time_is_loaded(spark, telemetry, tmp_folder):
    arrivals, state, ckpt = (os.path.join(tmp_folder, n) for n in ("in", "state", "ckpt"))
    for name, rest in (("a", 0), ("b", 1)):
        part = os.path.join(arrivals, name)
        telemetry.where(F.col("sample_id") % 2 == rest).coalesce(1).write.parquet(part)
        if rest:
            for f in os.listdir(part):
                os.utime(os.path.join(part, f), (time.time() - 30 * 86400,) * 2)
        source = pipelines.telemetry_stream(spark, arrivals, telemetry.schema)
        found = pipelines.stream_profiles(spark, source, state, ckpt)
    assert rows(found.profiles()) == rows(profiles.vehicle_profiles(telemetry))


def test_late_sample_moves_a_days_only_event(spark, tmp_folder):
    """Made-up samples around midnight: the late one splits a hard stop in two, on the day before."""
    midnight = 20_000 * 86_400_000
    sample = lambda i, ms, speed, hour: (i, 1, 1, midnight + ms, speed, None, None, dt.datetime(2024, 10, 5, hour))
    first, late = [sample(1, -1000, 60.0, 1), sample(2, 1000, 0.0, 1)], [sample(3, -100, 1.0, 2)]
    state = ProfileState(spark, os.path.join(tmp_folder, "state"), with_events=True)
    for batch in (first, late):
        state.apply(spark.createDataFrame(batch, SCHEMA))
    expected = rows(steps.driving_event_steps(spark.createDataFrame(first + late, SCHEMA)))
    assert [r[0] for r in expected] == [3]
    assert rows(state.events().drop("_bucket")) == expected
