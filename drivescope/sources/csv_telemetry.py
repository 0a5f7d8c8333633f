"""Sensor CSV exports: read trees of files, match columns by each file's header.

Export files do not agree on their layout: column order differs, a column may
be missing, headers may start with a byte-order mark, lines may end with a
carriage return, fields may be padded, quoted or cut short.  Spark's CSV reader
takes one header for all files and reads the others by position, so values
would land in the wrong columns.  Here every file is read as lines, its own
header (line 1) is parsed into column positions, and each record takes its
values from those positions.

Everything works on a lines table ``(file_name, line_no, line)``.  Files on
disk become such a table with ``read_upload_lines``; a table of lines kept
elsewhere can be parsed directly.  Line numbers come from the text scan without
gathering a file in one task: each file split counts its lines, a running sum
over the splits of a file (one row per split) gives each split's first line
number, and a line's number is that offset plus its position in the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from drivescope.schemas import CSV_FIELDS, CSV_SCAN_SCHEMA, CSV_STANDARD_HEADER
from drivescope.session import new_location

BOM = "\ufeff"  # byte-order mark
CSV_SUFFIX = ".csv"
REQUIRED = [h for h, _, _ in CSV_FIELDS]
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Quoted sections, removed before counting field separators.
QUOTED = r'"[^"]*"'
# A comma followed by an even number of double quotes up to the end of the line
# lies outside quotes and separates fields.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


# ---------------------------------------------------------------- files to lines


def _root_path(spark: SparkSession, folder: str) -> str:
    """The folder's path as it appears inside scanned file URIs, with a final '/'."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getRawPath().rstrip("/") + "/"


def folder_exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def lines_of_text(text: DataFrame, root_path: str) -> DataFrame:
    """Number the lines of a text scan that carries ``_metadata``.

    ``text`` must come straight from a text file scan, so that
    monotonically_increasing_id numbers each split's lines in file order.
    """
    return _numbered(_with_places(text), root_path)


def _with_places(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def _numbered(raw: DataFrame, root_path: str) -> DataFrame:
    """Line numbers from each line's split and its place there."""
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(splits, ["_path", "_block"])
    return numbered.select(
        # Paths come as URIs; a plus sign stands for itself there.
        F.url_decode(F.replace(F.substring_index(F.col("_path"), root_path, -1), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("int").alias("line_no"),
        "line",
    )


def read_upload_lines(spark: SparkSession, folder: str, csv_only: bool = True) -> DataFrame:
    """Lines of every file under ``folder`` at any depth, as (file_name, line_no, line).

    With ``csv_only`` only names ending in '.csv' (case-sensitive) are read.
    ``file_name`` is the path relative to ``folder``.
    """
    return lines_of_text(_csv_text(spark, folder, csv_only), _root_path(spark, folder))


def stored_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The lines written once as a table and read back.

    Numbering, headers and records each read the lines again; an upload can be
    thousands of small files, which are slow to open each time.
    """
    path = new_location(spark, "upload-lines")
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def _csv_text(spark: SparkSession, folder: str, csv_only: bool = True) -> DataFrame:
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if csv_only:
        reader = reader.option("pathGlobFilter", f"*{CSV_SUFFIX}")
    return reader.text(folder)


# ---------------------------------------------------------------- lines to rows


def _strip_line(c: Column) -> Column:
    """Drop one trailing carriage return, and close a quote that is still open.

    A line cut short inside a quoted note so keeps the fields before it.
    """
    line = F.when(c.contains("\r"), F.regexp_replace(c, "\r$", "")).otherwise(c)
    open_quote = c.contains('"') & (F.regexp_count(c, F.lit('"')) % 2 == 1)
    return F.when(open_quote, F.concat(line, F.lit('"'))).otherwise(line)


def _field_count(c: Column) -> Column:
    """Fields of a line: commas outside double quotes, plus one."""
    unquoted = F.regexp_replace(c, QUOTED, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def header_table(lines: DataFrame) -> DataFrame:
    """One row per file: has_bom, the cleaned column names and their count."""
    head = lines.where(F.col("line_no") == 1)
    raw = _strip_line(F.col("line"))
    has_bom = raw.startswith(BOM)
    clean = F.when(has_bom, F.substring(raw, 2, 1 << 30)).otherwise(raw)
    names = F.transform(F.split(clean, FIELD_SEPARATOR), lambda x: F.trim(F.regexp_replace(x, '^"|"$', "")))
    return head.select("file_name", has_bom.alias("has_bom"), names.alias("names"))


def _bigint(c: Column) -> Column:
    """Whole numbers, also written as '1000.0'; anything else is NULL."""
    d = c.try_cast(DecimalType(38, 6))
    return F.coalesce(c.try_cast("bigint"), F.when(d == F.floor(d), d.try_cast("bigint")))


def _double(c: Column) -> Column:
    """Decimal numbers; anything else, such as '12.5d' or 'Infinity', is NULL."""
    value = F.when(F.trim(c).rlike(DECIMAL), c.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def _fields(line: Column) -> Column:
    """The fields of a line; only lines that hold a quote need the slow search for separators."""
    return F.when(line.contains('"'), F.split(line, FIELD_SEPARATOR)).otherwise(F.split(line, ","))


def parse_telemetry_lines(lines: DataFrame) -> DataFrame:
    """Typed telemetry records of the '.csv' files in a lines table.

    Columns: file_name, line_no, vehicle_id, trip_id, ts_ms, speed_kmh,
    out_temp_c, maf_gps.  Values go by each file's own header; an absent
    column, a missing field, an empty field, 'NaN', 'n/a' or any unparsable
    value is NULL.

    The header table has one row per file.  It joins the records on file_name;
    Spark broadcasts it when its measured size is under the broadcast limit and
    otherwise sorts both sides, with skewed files split by adaptive execution.

    Each line is split once: its fields come out of ``inline``, through which Spark
    pushes no filter, so a later filter on a value doesn't split the line again for
    every mention of that value.
    """
    readable = lines.where(F.col("file_name").endswith(CSV_SUFFIX))
    positions = [F.array_position(F.col("names"), header).cast("int").alias(f"_i_{col}") for header, col, _ in CSV_FIELDS]
    headers = header_table(readable).select("file_name", *positions)

    body = _strip_line(F.col("line"))
    records = readable.where((F.col("line_no") > 1) & (F.trim(body) != "")).select(
        "file_name", "line_no", body.alias("_body")
    )

    def field(fields: Column, col: str) -> Column:
        i = F.col(f"_i_{col}")
        raw = F.trim(F.when(i > 0, F.try_element_at(fields, i)))
        unquoted = F.regexp_replace(F.regexp_replace(raw, '^"(.*)"$', "$1"), '""', '"')
        return F.when(raw.contains('"'), unquoted).otherwise(raw)

    # A lambda variable stands for the split line, so that all fields share it.
    texts = F.transform(F.array(_fields(F.col("_body"))), lambda f: F.struct(*[field(f, col).alias(col) for _, col, _ in CSV_FIELDS]))
    split = records.join(headers, "file_name").select("file_name", "line_no", F.inline(texts))
    typed = [(_bigint(F.col(col)) if kind == "bigint" else _double(F.col(col))).alias(col) for _, col, kind in CSV_FIELDS]
    return split.select("file_name", F.col("line_no").cast("int"), *typed)


def scan_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry from every '.csv' file under ``folder``, at any depth."""
    return parse_telemetry_lines(read_upload_lines(spark, folder))


def preview_telemetry(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """At most ``n`` records from the CSV files under ``folder``; empty if there are none.

    Lines are taken from the first splits on until they hold ``n`` records, and reading stops
    there, so a preview of a large upload reads only its beginning.  Splits are taken in order
    and from their first line, which is what the line numbers need.
    """
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], CSV_SCAN_SCHEMA)
    lines = _with_places(_csv_text(spark, folder))
    wanted = n + n // 10 + 1  # some lines are headers or blank
    while True:
        taken = lines.take(wanted)
        records = parse_telemetry_lines(_numbered(spark.createDataFrame(taken, lines.schema), _root_path(spark, folder))).limit(n)
        if len(taken) < wanted or records.count() == n:
            return records
        wanted *= 2


# ---------------------------------------------------------------- checks


def csv_file_audit(lines: DataFrame) -> DataFrame:
    """One row per file: is it read, BOM, missing required columns, standard
    column order, records and short records."""
    headers = header_table(lines)
    missing = F.array_join(
        F.filter(F.array(*[F.lit(h) for h in REQUIRED]), lambda h: ~F.array_contains(F.col("names"), h)), ","
    )
    standard = F.col("names") == F.array(*[F.lit(h) for h in CSV_STANDARD_HEADER])
    head = headers.select(
        "file_name",
        "has_bom",
        F.coalesce(missing, F.lit("")).alias("missing_columns"),
        F.coalesce(standard, F.lit(False)).alias("standard_order"),
        F.size("names").alias("_width"),
    )
    body = _strip_line(F.col("line"))
    per_file = (
        lines.where(F.col("line_no") > 1)
        .where(F.trim(body) != "")
        .select("file_name", _field_count(body).alias("_fields"))
    )
    counts = (
        per_file.join(head.select("file_name", "_width"), "file_name", "left")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_fields") < F.col("_width"), 1)).alias("short_records"),
        )
    )
    files = lines.select("file_name").distinct()
    return (
        files.join(head, "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            F.col("file_name").endswith(CSV_SUFFIX).alias("is_read"),
            F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
            F.coalesce("missing_columns", F.lit(",".join(REQUIRED))).alias("missing_columns"),
            F.coalesce("standard_order", F.lit(False)).alias("standard_order"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("short_records", F.lit(0)).cast("bigint").alias("short_records"),
        )
    )


def quarantined_files(audit: DataFrame) -> DataFrame:
    """Read files whose header lacks at least one required column."""
    return audit.where(F.col("is_read") & (F.col("missing_columns") != "")).select("file_name", "missing_columns")
