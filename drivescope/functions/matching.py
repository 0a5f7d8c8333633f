"""Joins in which NULL is a key value like any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with(df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``columns`` are in ``keys``, or with ``left_anti`` those that are not."""
    return df.alias("_l").join(keys.select(*columns).alias("_r"), _same(columns), how).select("_l.*")


def join_on(df: DataFrame, other: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """``df`` with the further columns of ``other``."""
    added = [f"_r.{c}" for c in other.columns if c not in columns]
    return df.alias("_l").join(other.alias("_r"), _same(columns), how).select("_l.*", *added)


def _same(columns: Sequence[str]):
    tests = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in columns]
    condition = tests[0]
    for test in tests[1:]:
        condition = condition & test
    return condition
