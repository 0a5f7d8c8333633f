"""What-if scenarios: fixed-formula consumption and cost, and input checks.

The consumption figure does not come from the energy model: it is a fixed
formula of speed, acceleration rate and temperature, in which braking has no
effect.  Inputs are never clamped; a NULL input used by the formula gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivescope.functions.numeric import nan_to_null
from drivescope.schemas import (
    ACCEL_PENALTY,
    BASE_KWH_PER_100KM,
    ENERGY_FEATURES,
    PRICE_PER_KWH,
    SCENARIO_DEFAULTS,
    SCENARIO_RANGES,
    SPEED_OPTIMUM_KMH,
    SPEED_PENALTY,
    TEMP_OPTIMUM_C,
    TEMP_PENALTY,
)


def kwh_per_100km(
    speed: str = "avg_speed_kmh", rapid: str = "rapid_accel_per_trip", temp: str = "avg_out_temp"
) -> Column:
    """14.5 + 0.05 |speed - 60| + 0.8 rapid + 0.2 |temp - 24|, in that order."""
    return (
        F.lit(BASE_KWH_PER_100KM)
        + F.lit(SPEED_PENALTY) * F.abs(F.col(speed) - F.lit(SPEED_OPTIMUM_KMH))
        + F.lit(ACCEL_PENALTY) * F.col(rapid)
        + F.lit(TEMP_PENALTY) * F.abs(F.col(temp) - F.lit(TEMP_OPTIMUM_C))
    )


def cost_per_100km(kwh: Column, price_per_kwh: float = PRICE_PER_KWH) -> Column:
    return kwh * F.lit(float(price_per_kwh))


def estimate_consumption(scenarios: DataFrame) -> DataFrame:
    return scenarios.select("scenario_id", kwh_per_100km().alias("kwh_per_100km"))


def estimate_cost(scenarios: DataFrame, price_per_kwh: float = PRICE_PER_KWH) -> DataFrame:
    return scenarios.select("scenario_id", cost_per_100km(kwh_per_100km(), price_per_kwh).alias("cost_per_100km"))


def assess_formula(scenarios: DataFrame, price_per_kwh: float = PRICE_PER_KWH, keep_inputs: bool = False) -> DataFrame:
    """Consumption and cost side by side, optionally after the four inputs."""
    kwh = kwh_per_100km()
    inputs = ENERGY_FEATURES if keep_inputs else []
    return scenarios.select(
        "scenario_id",
        *inputs,
        kwh.alias("kwh_per_100km"),
        cost_per_100km(kwh, price_per_kwh).alias("cost_per_100km"),
    )


def scenario_range_check(scenarios: DataFrame) -> DataFrame:
    """Flag requests with missing inputs or inputs outside the dashboard ranges."""
    vals = {c: nan_to_null(c) for c in ENERGY_FEATURES}
    null_inputs = sum((F.when(v.isNull(), 1).otherwise(0) for v in vals.values()), F.lit(0))
    in_range = F.lit(True)
    for c, (lo, hi) in SCENARIO_RANGES.items():
        in_range = in_range & vals[c].isNotNull() & (vals[c] >= F.lit(lo)) & (vals[c] <= F.lit(hi))
    is_default = F.lit(True)
    for c, d in SCENARIO_DEFAULTS.items():
        is_default = is_default & F.coalesce(vals[c] == F.lit(d), F.lit(False))
    return scenarios.select(
        "scenario_id",
        "channel",
        null_inputs.cast("int").alias("null_inputs"),
        F.coalesce(in_range, F.lit(False)).alias("in_range"),
        is_default.alias("is_default"),
    )
