"""Where jobs keep their intermediate tables, models and stream progress.

Jobs that cut lineage or keep state write under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is missing (a local
session, as in tests) is a private folder created and set.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a private folder if unset."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        path = conf
    elif not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        path = tempfile.mkdtemp(prefix="drivescope-")
        spark.conf.set("spark.checkpoint.dir", path)
    jsc = spark.sparkContext._jsc.sc()
    if jsc.getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder for one run."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs_path(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path``, so small records land on the same
    storage (HDFS, object store, local disk) as the tables beside them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder``; empty if it does not exist."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing any earlier one."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
