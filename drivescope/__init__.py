"""drivescope: vehicle telemetry analytics on Spark DataFrames.

Raw sensor samples become acceleration and braking events, the events become one
driving profile per vehicle, profiles are clustered into named driving styles and
compared on energy use, a boosted-tree model learns energy per trip, and what-if
scenarios are scored for consumption and cost.  Every function takes and returns
Spark DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
