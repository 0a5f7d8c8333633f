"""Per-step kinematics: time step, speed change, acceleration and event flags.

The arithmetic keeps a fixed order in double precision: time difference over
1000, speed difference over 3.6, then their quotient.  A rise of 9 km/h over
exactly one second therefore lands exactly on 2.5 m/s² and is not flagged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drivescope.schemas import ACCEL_THRESHOLD_MPS2, KMH_PER_MPS


def delta_t_sec(ts: str = "ts_ms", prev_ts: str = "prev_ts_ms") -> Column:
    return (F.col(ts) - F.col(prev_ts)) / F.lit(1000.0)


def delta_v_mps(speed: str = "speed_kmh", prev_speed: str = "prev_speed_kmh") -> Column:
    return (F.col(speed) - F.col(prev_speed)) / F.lit(KMH_PER_MPS)


def acceleration(dv: str = "delta_v_mps", dt: str = "delta_t_sec") -> Column:
    """Acceleration in m/s²; NULL (never an error) when the step is 0 or missing."""
    return F.when(F.col(dt) != 0, F.col(dv) / F.col(dt))


def is_rapid_accel(accel: str = "accel_mps2", threshold: float = ACCEL_THRESHOLD_MPS2) -> Column:
    return F.when(F.col(accel) > F.lit(float(threshold)), 1).otherwise(0)


def is_harsh_brake(accel: str = "accel_mps2", threshold: float = ACCEL_THRESHOLD_MPS2) -> Column:
    return F.when(F.col(accel) < F.lit(-float(threshold)), 1).otherwise(0)


def usable_step(dt: str = "delta_t_sec", max_gap_s: float = 100.0) -> Column:
    """A step counts when 0 < dt < max_gap_s, both bounds strict."""
    return (F.col(dt) > 0) & (F.col(dt) < F.lit(float(max_gap_s)))
