"""The batch job from a tree of sensor CSV exports to a stored profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivescope.operators.profiles import vehicle_profiles
from drivescope.operators.steps import READING_ORDER
from drivescope.sources import csv_telemetry, profile_store


def csv_vehicle_profiles(records: DataFrame) -> DataFrame:
    """Profiles of CSV records.  They carry no sample number, so samples of one
    trip that share a timestamp are ordered by speed, temperature and air flow
    (ascending, NULL first)."""
    return vehicle_profiles(records, order=READING_ORDER)


def process_uploads(
    spark: SparkSession,
    upload_folder: str,
    output_path: str,
    report_path: str | None = None,
    files: int | None = 1,
) -> DataFrame:
    """Read every '.csv' file under ``upload_folder``, profile the vehicles and
    replace ``output_path`` with the profiles as Parquet (one part file by
    default).  Files whose header lacks a required column are listed in
    ``report_path`` when given; their present columns are still read, the
    absent ones as NULL.  Returns the table as read back, so a rerun on the
    same input gives the same table.
    """
    lines = csv_telemetry.stored_lines(spark, csv_telemetry.read_upload_lines(spark, upload_folder))
    if report_path:
        audit = csv_telemetry.csv_file_audit(lines)
        csv_telemetry.quarantined_files(audit).write.mode("overwrite").parquet(report_path)
    records = csv_telemetry.parse_telemetry_lines(lines)
    profile_store.write_profiles(csv_vehicle_profiles(records), output_path, files)
    return profile_store.read_profiles(spark, output_path)
