"""Column names, schemas and the domain constants shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Thresholds and limits of the profile job.
ACCEL_THRESHOLD_MPS2 = 2.5  # rapid acceleration above +2.5 m/s², harsh braking below -2.5
MAX_GAP_S = 100.0  # a step must be strictly shorter than 100 s to count
KMH_PER_MPS = 3.6

# Samples are split into time buckets of this many milliseconds (ten minutes)
# for the predecessor search, so that no single (vehicle, trip) group lands in
# one task: even a group that mixes many vehicles (a missing vehicle key) holds
# only ten minutes of their samples per bucket.
DEFAULT_BUCKET_MS = 600_000

TELEMETRY_COLUMNS = [
    "sample_id",
    "vehicle_id",
    "trip_id",
    "ts_ms",
    "speed_kmh",
    "out_temp_c",
    "maf_gps",
]
MEASURES = ["speed_kmh", "out_temp_c", "maf_gps"]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_speed_kmh", T.DoubleType()),
        T.StructField("rapid_accel_count", T.LongType()),
        T.StructField("harsh_brake_count", T.LongType()),
        T.StructField("avg_out_temp", T.DoubleType()),
        T.StructField("total_energy_proxy", T.DoubleType()),
        T.StructField("rapid_accel_per_trip", T.DoubleType()),
        T.StructField("harsh_brake_per_trip", T.DoubleType()),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

# The energy model's features, in model order.
ENERGY_FEATURES = [
    "avg_speed_kmh",
    "rapid_accel_per_trip",
    "harsh_brake_per_trip",
    "avg_out_temp",
]
# The clustering features.
STYLE_FEATURES = ["rapid_accel_per_trip", "harsh_brake_per_trip"]

# Style names, gentlest first.
SMOOTH, REGULAR, AGGRESSIVE = "smooth", "regular", "aggressive"

# The what-if consumption formula: kWh/100 km = base + speed, acceleration and
# temperature penalties; braking does not enter.  Cost uses a price per kWh (yuan).
BASE_KWH_PER_100KM = 14.5
SPEED_OPTIMUM_KMH = 60.0
SPEED_PENALTY = 0.05
ACCEL_PENALTY = 0.8
TEMP_OPTIMUM_C = 24.0
TEMP_PENALTY = 0.2
PRICE_PER_KWH = 0.8

# Dashboard input ranges and defaults of a what-if request.
SCENARIO_RANGES = {
    "avg_speed_kmh": (0.0, 120.0),
    "rapid_accel_per_trip": (0.0, 10.0),
    "harsh_brake_per_trip": (0.0, 10.0),
    "avg_out_temp": (-10.0, 40.0),
}
SCENARIO_DEFAULTS = {
    "avg_speed_kmh": 40.0,
    "rapid_accel_per_trip": 1.0,
    "harsh_brake_per_trip": 1.0,
    "avg_out_temp": 20.0,
}

# CSV export headers mapped to telemetry columns and types.
CSV_FIELDS = [
    ("VehId", "vehicle_id", "bigint"),
    ("Trip", "trip_id", "bigint"),
    ("Timestampms", "ts_ms", "bigint"),
    ("Vehicle_Speed_km_per_h", "speed_kmh", "double"),
    ("OAT_DegC", "out_temp_c", "double"),
    ("MAF_g_per_sec", "maf_gps", "double"),
]
# The ten columns of a standard export file, in their standard order.
CSV_STANDARD_HEADER = [
    "DayNum",
    "VehId",
    "Trip",
    "Timestampms",
    "Latitude_deg",
    "Longitude_deg",
    "Vehicle_Speed_km_per_h",
    "MAF_g_per_sec",
    "Engine_RPM",
    "OAT_DegC",
]
CSV_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("out_temp_c", T.DoubleType()),
        T.StructField("maf_gps", T.DoubleType()),
    ]
)
