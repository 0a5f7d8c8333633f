"""Step chain and vehicle profiles on small hand-made telemetry."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drivescope.operators import profiles, steps
from tests.conftest import rows

TELEMETRY = "sample_id bigint, vehicle_id bigint, trip_id bigint, ts_ms bigint, speed_kmh double, out_temp_c double, maf_gps double"

# Each row checks one boundary of the profile rules.
EDGE_ROWS = [
    (1, 1, 1, 0, 0.0, 99.0, 99.0),  # first in its trip: dropped
    (2, 1, 1, 1000, 9.0, 10.0, 1.0),  # exactly +2.5 m/s²: not flagged
    (3, 1, 1, 2000, 19.0, 12.0, 2.0),  # +2.78: rapid
    (4, 1, 1, 3000, None, 99.0, 99.0),  # no speed: removed before the pairing
    (5, 1, 1, 4000, 0.0, 14.0, 3.0),  # pairs with sample 3, -2.64: harsh
    (6, 1, 1, 104000, 50.0, 99.0, 99.0),  # gap of exactly 100 s: dropped
    (7, 1, 1, 105000, 41.0, None, 4.0),  # pairs with dropped sample 6; exactly -2.5
    (8, 1, 1, None, 30.0, 99.0, 99.0),  # no time: removed
    (9, 1, 2, 0, 20.0, 99.0, 99.0),  # the pairing restarts in each trip
    (10, 1, 2, 99999, 30.0, 20.0, None),  # gap of 99.999 s: kept
    (11, 1, 3, 0, 60.0, 99.0, 99.0),  # a one-sample trip is not counted
    (12, 2, 1, 0, 0.0, None, None),  # vehicle without these sensors
    (13, 2, 1, 1000, 10.0, None, None),  # rapid
    (14, 2, 1, 2000, 20.0, None, None),  # the same manoeuvre counts again
    (15, 3, 1, 0, 10.0, 5.0, 1.0),  # this vehicle gets no profile
    (16, 4, 1, 0, 10.0, 5.0, 1.0),  # first in its trip
    (17, 4, 1, 1000, 10.0, 5.0, 1.0),  # tie: the lower sample_id is kept
    (18, 4, 1, 1000, 40.0, 5.0, 1.0),  # tie: dropped, but precedes sample 19
    (19, 4, 1, 2000, 40.0, 5.0, 1.0),  # acceleration 0
    (20, 5, None, 0, 10.0, 5.0, 1.0),  # NULL trip key
    (21, 5, None, 1000, 30.0, 5.0, 1.0),  # kept, yet total_trips is 0
]

EXPECTED = [
    (1, 2, 19.8, 1, 1, 14.0, 10.0, 0.5, 0.5),
    (2, 1, 15.0, 2, 0, None, None, 2.0, 0.0),
    (4, 1, 25.0, 0, 0, 5.0, 2.0, 0.0, 0.0),
    (5, 0, 30.0, 1, 0, 5.0, 1.0, None, None),
]


def telemetry(spark, data):
    return spark.createDataFrame(data, TELEMETRY)


@pytest.mark.parametrize("bucket_ms", [None, 3_600_000, 1000, 1])
def test_edge_profiles(spark, bucket_ms):
    got = rows(profiles.vehicle_profiles(telemetry(spark, EDGE_ROWS), bucket_ms=bucket_ms))
    assert got == sorted(EXPECTED, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_copies_and_nan_change_nothing(spark):
    extra = [
        (3, 1, 1, 2000, 19.0, 12.0, 2.0),  # exact copy of a kept rapid sample
        (14, 2, 1, 2000, 20.0, None, None),  # copy of the last sample of a trip
        (30, 2, 1, 2500, float("nan"), 1.0, 1.0),  # NaN speed counts as missing
        (31, 1, 2, 50000, 25.0, float("nan"), 7.0),  # NaN temperature ignored
    ]
    base = rows(profiles.vehicle_profiles(telemetry(spark, EDGE_ROWS + extra[:3])))
    assert base == rows(profiles.vehicle_profiles(telemetry(spark, EDGE_ROWS)))
    with_nan_temp = {r[0]: r for r in rows(profiles.vehicle_profiles(telemetry(spark, EDGE_ROWS + extra)))}
    assert with_nan_temp[1][5] == 14.0  # mean temperature unchanged by a NaN reading
    assert with_nan_temp[1][6] == 17.0  # air flow of the new kept sample added


def test_no_sample_has_both_flags_and_events_match_counts(spark):
    tel = telemetry(spark, EDGE_ROWS)
    flagged = steps.flagged_steps(tel)
    assert flagged.where((F.col("is_rapid_accel") == 1) & (F.col("is_harsh_brake") == 1)).count() == 0
    events = steps.driving_event_steps(tel).groupBy("vehicle_id", "event_type").count()
    counts = {(r[0], r[1]): r[2] for r in events.collect()}
    for vid, _, _, rapid, harsh, *_ in EXPECTED:
        assert counts.get((vid, "rapid_accel"), 0) == rapid
        assert counts.get((vid, "harsh_brake"), 0) == harsh


def test_drop_reasons_add_up(spark):
    got = dict(rows(steps.step_drop_reasons(telemetry(spark, EDGE_ROWS))))
    assert sum(got.values()) == len(EDGE_ROWS)
    assert got["incomplete"] == 2
    assert got["equal_timestamp"] == 1
    assert got["long_gap"] == 1
    assert got["first_in_trip"] == 7
    assert got["kept"] == 10


def test_deduplicate_keeps_first_received(spark):
    df = spark.createDataFrame(
        [(1, 10, "2026-03-02 10:00:00"), (1, 10, "2026-03-02 09:00:00"), (1, 10, "2026-03-02 09:00:00"), (2, 11, "2026-03-03 00:00:00")],
        "sample_id bigint, vehicle_id bigint, received_at string",
    ).withColumn("received_at", F.to_timestamp_ntz("received_at"))
    out = steps.deduplicate_telemetry(df)
    got = rows(out.withColumn("received_at", F.col("received_at").cast("string")))
    assert got == [(1, 10, "2026-03-02 09:00:00"), (2, 11, "2026-03-03 00:00:00")]
    assert rows(steps.deduplicate_telemetry(out)) == rows(out)


samples = st.lists(
    st.tuples(
        st.integers(1, 3),  # vehicle
        st.one_of(st.none(), st.integers(1, 3)),  # trip
        st.integers(0, 400),  # time in units of 250 ms
        st.one_of(st.none(), st.integers(0, 60)),  # speed
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(samples, st.integers(0, 10_000))
def test_order_partitioning_and_buckets_change_nothing(spark, data, shift):
    """Row order, partitioning, bucket length and a shift of all times give the
    same profiles as the plain per-trip window."""
    base = [
        (i, v, t, ts * 250, None if s is None else float(s), float(i % 7), float(i % 5))
        for i, (v, t, ts, s) in enumerate(data)
    ]
    plain = rows(profiles.vehicle_profiles(telemetry(spark, base), bucket_ms=None))
    shuffled = list(base)
    random.Random(shift).shuffle(shuffled)
    moved = [(a, b, c, d + shift * 1000, e, f, g) for a, b, c, d, e, f, g in shuffled]
    df = telemetry(spark, moved).repartition(3)
    assert rows(profiles.vehicle_profiles(df, bucket_ms=5000)) == plain
    assert rows(profiles.vehicle_profiles(df, bucket_ms=3_600_000)) == plain


def _pairs(df):
    return rows(df.select("sample_id", "vehicle_id", "trip_id", "ts_ms", "speed_kmh", "prev_ts_ms", "prev_speed_kmh"))


@settings(max_examples=8, deadline=None)
@given(samples)
def test_buckets_pair_like_the_plain_window(spark, data):
    """Many samples share a timestamp here, and some rows are exact copies."""
    base = [
        (i, v, t, ts * 250 // 4 * 4, None if s is None else float(s), 1.0, 1.0)
        for i, (v, t, ts, s) in enumerate(data)
    ]
    base += base[: len(base) // 3]
    samples_df = steps.complete_samples(telemetry(spark, base)).repartition(3)
    plain = _pairs(steps.previous_sample(samples_df, bucket_ms=None))
    assert _pairs(steps.previous_sample(samples_df, bucket_ms=5000)) == plain
    assert _pairs(steps.previous_sample(samples_df, bucket_ms=3_600_000)) == plain


def test_buckets_on_odd_rows(spark, odd):
    tel = spark.read.parquet(f"{odd}/telemetry.parquet")
    samples_df = steps.complete_samples(tel, keep=steps.SAMPLE_ORDER)
    assert _pairs(steps.previous_sample(samples_df)) == _pairs(steps.previous_sample(samples_df, bucket_ms=None))
    assert _pairs(steps.flagged_steps(tel)) == _pairs(steps.flagged_steps(tel, bucket_ms=None))


def test_one_timestamp_copied_many_times(spark):
    tel = telemetry(spark, EDGE_ROWS)
    copied = tel.union(tel.where("sample_id = 3").crossJoin(spark.range(20_000)).drop("id"))
    assert rows(profiles.vehicle_profiles(copied)) == rows(profiles.vehicle_profiles(tel))
    assert dict(rows(steps.step_drop_reasons(copied)))["equal_timestamp"] == 20_001
    twins = steps.previous_sample(steps.complete_samples(copied)).where("sample_id = 3 and prev_ts_ms = ts_ms")
    assert twins.count() == 20_000


def test_profiles_read_the_telemetry_once(spark, sf0001, capsys):
    profiles.vehicle_profiles(spark.read.parquet(f"{sf0001}/telemetry.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert "Join" not in plan
