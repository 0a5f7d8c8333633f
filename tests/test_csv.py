"""CSV uploads: header-by-name parsing, audit, preview and the profile job."""

import csv
import io
import os

import pytest

from drivescope.plans import catalog, csv_job
from drivescope.sources import csv_telemetry
from drivescope.streaming import pipelines
from tests.conftest import rows

HEADER = "DayNum,VehId,Trip,Timestampms,Latitude_deg,Longitude_deg,Vehicle_Speed_km_per_h,MAF_g_per_sec,Engine_RPM,OAT_DegC"
FIELDS = {"VehId": "vehicle_id", "Trip": "trip_id", "Timestampms": "ts_ms", "Vehicle_Speed_km_per_h": "speed_kmh", "OAT_DegC": "out_temp_c", "MAF_g_per_sec": "maf_gps"}


def _num(text, whole):
    text = (text or "").strip()
    try:
        v = float(text)
    except ValueError:
        return None
    if v != v:
        return None
    if whole:
        return int(v) if v == int(v) else None
    return v


def brute_force(lines):
    """Parse a lines table with Python's csv module, file by file."""
    files = {}
    for name, no, line in lines:
        files.setdefault(name, []).append((no, line))
    out = []
    for name, body in files.items():
        if not name.endswith(".csv"):
            continue
        body.sort()
        head = body[0][1].rstrip("\r")
        head = head[1:] if head.startswith("﻿") else head
        names = [h.strip().strip('"') for h in head.split(",")]
        for no, line in body[1:]:
            text = line.rstrip("\r")
            if not text.strip():
                continue
            values = next(csv.reader(io.StringIO(text)))
            rec = {}
            for h, col in FIELDS.items():
                i = names.index(h) if h in names else -1
                raw = values[i] if 0 <= i < len(values) else None
                rec[col] = _num(raw, col in ("vehicle_id", "trip_id", "ts_ms"))
            out.append((name, no, rec["vehicle_id"], rec["trip_id"], rec["ts_ms"], rec["speed_kmh"], rec["out_temp_c"], rec["maf_gps"]))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_matches_python_csv(spark, request, folder):
    sf = request.getfixturevalue(folder)
    lines = catalog.sensor_csv_lines(spark, sf)
    expected = brute_force([(r[0], r[1], r[2]) for r in lines.select("file_name", "line_no", "line").collect()])
    got = rows(catalog.csv_telemetry_scan(spark, sf))
    assert got == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_file_layouts(spark, tmp_folder):
    # Three .csv files at depths 0, 1 and 2, plus files that must be skipped.
    write(tmp_folder, "a.csv", HEADER + "\n1,7,1,0,0,0,10,1,0,5\n1,7,1,1000,0,0,20,2,0,6\n")
    write(tmp_folder, "x/b.csv", "﻿VehId, Trip ,Timestampms,Vehicle_Speed_km_per_h,MAF_g_per_sec,Notes\r\n8,2,1000.0,30,3,\"a, b\"\r\n8,2,2000,n/a\r\n")
    write(tmp_folder, "x/y/c.csv", "Trip,VehId,Timestampms,Vehicle_Speed_km_per_h,OAT_DegC,MAF_g_per_sec\n3,9,5,NaN,1,2\n\n")
    write(tmp_folder, "x/d.txt", HEADER + "\n1,99,1,0,0,0,10,1,0,5\n")
    write(tmp_folder, "x/e.CSV", HEADER + "\n1,99,1,0,0,0,10,1,0,5\n")
    got = rows(csv_telemetry.scan_telemetry(spark, tmp_folder))
    assert got == [
        ("a.csv", 2, 7, 1, 0, 10.0, 5.0, 1.0),
        ("a.csv", 3, 7, 1, 1000, 20.0, 6.0, 2.0),
        ("x/b.csv", 2, 8, 2, 1000, 30.0, None, 3.0),
        ("x/b.csv", 3, 8, 2, 2000, None, None, None),
        ("x/y/c.csv", 2, 9, 3, 5, None, 1.0, 2.0),
    ]
    audit = {r["file_name"]: r for r in csv_telemetry.csv_file_audit(csv_telemetry.read_upload_lines(spark, tmp_folder, csv_only=False)).collect()}
    assert set(audit) == {"a.csv", "x/b.csv", "x/y/c.csv", "x/d.txt", "x/e.CSV"}
    # Hadoop's line reader drops a leading byte-order mark, so files read from
    # disk never show one; the header is still read correctly.
    assert audit["x/b.csv"]["missing_columns"] == "OAT_DegC"
    assert audit["x/b.csv"]["short_records"] == 1 and audit["x/b.csv"]["records"] == 2
    assert audit["a.csv"]["standard_order"] and not audit["x/y/c.csv"]["standard_order"]
    assert not audit["x/d.txt"]["is_read"] and not audit["x/e.CSV"]["is_read"]


def test_preview_limits_and_missing_folder(spark, tmp_folder):
    body = "\n".join(f"1,7,1,{i * 1000},0,0,{i % 50},1,0,5" for i in range(10_001))
    write(tmp_folder, "big.csv", HEADER + "\n" + body)
    assert csv_telemetry.preview_telemetry(spark, tmp_folder).count() == 10_000
    empty = csv_telemetry.preview_telemetry(spark, os.path.join(tmp_folder, "missing"))
    assert empty.count() == 0 and len(empty.columns) == 8


def test_preview_reads_only_the_beginning(spark, tmp_folder):
    """One made-up file of 60 MB, of which 500 records are asked for."""
    body = "\n".join(f"1,7,1,{i * 1000},0,0,{i % 50},1,0,5" for i in range(2_000_000))
    write(tmp_folder, "big.csv", HEADER + "\n" + body)
    storage = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get("file")
    before = storage.getLong("bytesRead")
    got = csv_telemetry.preview_telemetry(spark, tmp_folder, 500).collect()
    assert storage.getLong("bytesRead") - before < os.path.getsize(os.path.join(tmp_folder, "big.csv")) / 20
    assert sorted(r["line_no"] for r in got) == list(range(2, 502))
    assert all(r["ts_ms"] == (r["line_no"] - 2) * 1000 for r in got)


def test_preview_rows_are_rows_of_the_scan(spark, tmp_folder):
    """Many small files, some with made-up blank lines, and fewer records than asked for."""
    for i in range(30):
        write(tmp_folder, f"{i % 3}/{i}.csv", HEADER + "\n" + "\n\n\n".join(f"1,{i},1,{j},0,0,5,1,0,5" for j in range(i)))
    everything = rows(csv_telemetry.scan_telemetry(spark, tmp_folder))
    assert rows(csv_telemetry.preview_telemetry(spark, tmp_folder)) == everything
    some = rows(csv_telemetry.preview_telemetry(spark, tmp_folder, 100))
    assert len(set(some)) == 100 and set(some) <= set(everything)


def test_profile_job_rerun_gives_same_table(spark, tmp_folder):
    write(tmp_folder, "up/a.csv", HEADER + "\n1,7,1,0,0,0,10,1,0,5\n1,7,1,1000,0,0,20,2,0,6\n1,7,1,1000,0,0,5,2,0,6\n1,7,1,2000,0,0,5,2,0,6\n")
    out = os.path.join(tmp_folder, "profiles")
    first = rows(csv_job.process_uploads(spark, os.path.join(tmp_folder, "up"), out))
    second = rows(csv_job.process_uploads(spark, os.path.join(tmp_folder, "up"), out))
    assert first == second
    # Equal timestamps: the lower speed (5) comes first and is kept; the dropped
    # twin (20) still precedes the next sample, which is then a harsh brake.
    assert first == [(7, 1, 5.0, 0, 1, 6.0, 4.0, 0.0, 1.0)]
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1


def test_audit_sees_byte_order_mark_in_lines(spark):
    lines = spark.createDataFrame(
        [("u/a.csv", 1, "﻿" + HEADER + "\r"), ("u/a.csv", 2, "1,7,1,0,0,0,10,1,0,5\r"), ("u/a.csv", 3, "1,7,1")],
        "file_name string, line_no int, line string",
    )
    row = csv_telemetry.csv_file_audit(lines).first()
    assert row["has_bom"] and row["standard_order"] and row["missing_columns"] == ""
    assert (row["records"], row["short_records"]) == (2, 1)
    parsed = rows(csv_telemetry.parse_telemetry_lines(lines))
    assert parsed == [("u/a.csv", 2, 7, 1, 0, 10.0, 5.0, 1.0), ("u/a.csv", 3, 7, 1, None, None, None, None)]


def test_open_quotes_odd_numbers_and_file_names(spark, tmp_folder):
    """Lines made up to be cut inside a note, and values that only look like numbers."""
    head = "VehId,Trip,Timestampms,Vehicle_Speed_km_per_h,OAT_DegC,MAF_g_per_sec,Notes\n"
    body = '7,1,0,10.5,5,1,"a, b"\n7,1,1,11,5,2,"cut, sho\n7,1,2,12.5d,Infinity,1e999,x\n7,1,3,+.5,-2.,1e1,"'
    write(tmp_folder, "my trip é+1.csv", head + body)
    lines = csv_telemetry.read_upload_lines(spark, tmp_folder)
    got = rows(csv_telemetry.parse_telemetry_lines(lines).select("file_name", "ts_ms", "speed_kmh", "out_temp_c", "maf_gps"))
    name = "my trip é+1.csv"
    assert got == [(name, 0, 10.5, 5.0, 1.0), (name, 1, 11.0, 5.0, 2.0), (name, 2, None, None, None), (name, 3, 0.5, -2.0, 10.0)]


def test_comma_in_a_quoted_column_name(spark):
    """A made-up header whose first name has a comma in it."""
    lines = [("a.csv", 1, '"Notes, free",VehId,"Trip",Timestampms,Vehicle_Speed_km_per_h,OAT_DegC,MAF_g_per_sec'), ("a.csv", 2, '"x, y",7,1,5,10,4,3')]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert rows(csv_telemetry.parse_telemetry_lines(table)) == [("a.csv", 2, 7, 1, 5, 10.0, 4.0, 3.0)]
    audit = csv_telemetry.csv_file_audit(table).first()
    assert (audit["missing_columns"], audit["short_records"]) == ("", 0)


def test_a_filter_on_values_splits_no_line_again(spark):
    lines = spark.createDataFrame([("a.csv", 1, HEADER), ("a.csv", 2, "1,2,3,4,5,6,7,8,9,10")], "file_name string, line_no int, line string")
    found = csv_telemetry.parse_telemetry_lines(lines).where("speed_kmh is not null and ts_ms is not null")
    assert [(r["vehicle_id"], r["ts_ms"], r["speed_kmh"]) for r in found.collect()] == [(2, 4, 7.0)]
    body = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "split(_body" in x]
    # Once for a line with quotes, once for one without.
    assert len(body) == 1 and body[0].count("split(_body") == 2


def test_many_small_uploads_make_one_batch(spark, tmp_folder):
    """Twenty made-up files, each a second of driving."""
    for i in range(20):
        write(f"{tmp_folder}/in", f"{i}.csv", f"{HEADER}\n1,{i % 3},{i},1000,0,0,10,1,1,20\n1,{i % 3},{i},2000,0,0,30,1,1,20")
    table = pipelines.ingest_csv_stream(spark, f"{tmp_folder}/in", f"{tmp_folder}/table", f"{tmp_folder}/p1")
    assert table.count() == 40
    assert [n for n in os.listdir(f"{tmp_folder}/table") if n.startswith("batch=")] == ["batch=0"]


def test_profiles_of_many_small_uploads_take_one_refresh(spark, tmp_folder):
    """Made-up files as above; a smaller limit takes a few at a time, with the same result."""
    for i in range(9):
        write(f"{tmp_folder}/in", f"{i}.csv", f"{HEADER}\n1,{i % 3},{i},1000,0,0,10,1,1,20\n1,{i % 3},{i},2000,0,0,30,1,1,20")
    found = pipelines.stream_csv_profiles(spark, f"{tmp_folder}/in", f"{tmp_folder}/state", f"{tmp_folder}/p1")
    assert [(r["vehicle_id"], r["total_trips"], r["rapid_accel_count"]) for r in found.orderBy("vehicle_id").collect()] == [(v, 3, 3) for v in range(3)]
    assert len([n for n in os.listdir(f"{tmp_folder}/state/log") if n.endswith(".json") and n[0] != "."]) == 1
    few = 4 * os.path.getsize(f"{tmp_folder}/in/0.csv")
    again = pipelines.stream_csv_profiles(spark, f"{tmp_folder}/in", f"{tmp_folder}/state2", f"{tmp_folder}/p2", bytes_per_batch=few)
    assert rows(again) == rows(found)
    assert len([n for n in os.listdir(f"{tmp_folder}/state2/log") if n.endswith(".json") and n[0] != "."]) > 1
