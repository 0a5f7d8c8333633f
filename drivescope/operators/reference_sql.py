"""Reference SQL texts (DuckDB dialect) that state what some jobs return.

Each ``NAME.sql`` file beside the operator modules answers the job of that name
over tables registered as views (``telemetry``, ``stored_profiles``,
``scenarios``).  They exist for testing: an independent engine computing the
same result from the definition, not from our Spark plan.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("drivescope.operators")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("drivescope.operators").joinpath(f"{name}.sql").read_text()
