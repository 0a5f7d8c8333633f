"""Exact, order-independent arithmetic for means, sums and rates.

Spark adds doubles in whatever order the partitions arrive, so a mean that lies
on a rounding boundary (x.xx5) can round either way from run to run.  Sums here
are taken over DECIMAL values instead: each reading is converted once (by its
shortest decimal form), additions are exact, and the result is the same for any
partitioning, for any split into batches and for any arrival order.  That is
what lets incremental and streaming profiles equal the batch profiles exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Readings are held with ten decimals and up to fourteen integer digits; sums of
# them widen to DECIMAL(38, 10), enough for 10^18 readings of 10^9 or more.
READING = DecimalType(24, 10)
TOTAL = DecimalType(38, 10)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A NaN reading counts as missing."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def exact(c: Column | str) -> Column:
    """A double reading as an exact decimal."""
    return col_of(c).cast(READING)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of the non-NULL readings; NULL when there are none."""
    return F.sum(exact(c)).cast(TOTAL)


def resum(c: Column | str) -> Column:
    """Sum of partial exact sums, keeping the decimal type."""
    return F.sum(col_of(c)).cast(TOTAL)


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(c, digits).cast("double")


def exact_mean(total: Column | str, n: Column | str, digits: int = 2) -> Column:
    """total / n rounded half up; NULL when n is 0 or NULL."""
    total, n = col_of(total), col_of(n)
    q = total.cast(TOTAL) / n.cast(DecimalType(20, 0))
    return F.when(n > 0, round_half_up(q, digits))


def ratio_2dp(count: Column | str, trips: Column | str, digits: int = 2) -> Column:
    """count / trips rounded half up, NULL when trips is 0 (never an error)."""
    count, trips = col_of(count), col_of(trips)
    q = count.cast(DecimalType(20, 0)) / trips.cast(DecimalType(20, 0))
    return F.when(trips > 0, round_half_up(q, digits))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den in double; NULL when either is NULL or den is 0."""
    num, den = col_of(num), col_of(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))
