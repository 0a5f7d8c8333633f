"""Refresh a fleet's tables from its uploads: profiles, driving styles and the energy model.

    spark-submit --py-files drivescope.zip refresh_fleet.py UPLOADS OUTPUT

``UPLOADS`` is a folder with sensor CSV files at any depth.  ``OUTPUT`` gets four folders,
each replaced as a whole:

* ``profiles``: one row per vehicle, as Parquet,
* ``styles``: the profiles with each vehicle's cluster and driving style,
* ``energy-model``: the fitted model, for scoring jobs,
* ``incomplete-files``: files whose header lacks a required column.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from drivescope.operators import energy_model, stored, styles
from drivescope.plans.csv_job import csv_vehicle_profiles
from drivescope.session import new_location
from drivescope.sources import csv_telemetry, profile_store


def refresh_fleet(spark: SparkSession, uploads: str, output: str) -> DataFrame:
    """Replace all outputs with those of the files that are in ``uploads`` now.

    The profiles are worked out once; styles and model are fitted on what was stored.  Outputs
    are replaced one after the other when all of them are ready, so a run that fails before
    leaves them as they were.  So does one that finds no vehicle with a usable step: it raises
    ValueError.  Returns each vehicle's trips, style, energy per trip and the model's prediction.
    """
    lines = csv_telemetry.read_upload_lines(spark, uploads)
    fresh = new_location(spark, "fleet-profiles")
    profile_store.write_profiles(csv_vehicle_profiles(csv_telemetry.parse_telemetry_lines(lines)), fresh, files=None)
    profiles = profile_store.read_profiles(spark, fresh)
    if profiles.isEmpty():
        raise ValueError(f"no vehicle has a usable step in the CSV files under {uploads}")
    styled = styles.driving_styles(profiles)
    model = energy_model.fitted_model(profiles)
    incomplete = csv_telemetry.quarantined_files(csv_telemetry.csv_file_audit(lines))

    at = lambda name: os.path.join(output, name)
    profile_store.write_profiles(profiles, at("profiles"))
    styled.drop("cost").write.mode("overwrite").parquet(at("styles"))
    energy_model.save_model(model, at("energy-model"))
    incomplete.write.mode("overwrite").parquet(at("incomplete-files"))
    return fleet_summary(spark, output)


def fleet_summary(spark: SparkSession, output: str) -> DataFrame:
    """One row per vehicle from the stored outputs of a refresh."""
    model = energy_model.load_model(os.path.join(output, "energy-model"))
    styled = spark.read.parquet(os.path.join(output, "styles"))
    return energy_model.score(model, styled, fill=True).select(
        "vehicle_id", "total_trips", "style", stored.energy_per_trip_col().alias("energy_per_trip"), "predicted_energy"
    )


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh vehicle profiles, driving styles and the energy model.")
    parser.add_argument("uploads", help="folder with the uploaded CSV files")
    parser.add_argument("output", help="folder for the profiles, styles, model and report")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("fleet refresh").getOrCreate()
    refresh_fleet(spark, chosen.uploads, chosen.output).groupBy("style").count().orderBy("style").show()
