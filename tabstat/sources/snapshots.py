"""Versioned table writes: replace-on-rerun without deleting anything.

A table lives in a folder of versions ``<location>/v=<n>``.  Writing makes a
new version; readers always take the newest version whose ``_SUCCESS``
marker exists, so a re-run atomically replaces the table's content and a
crashed write is simply never seen.  Nothing is ever removed, which keeps
re-runs safe on shared storage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_VERSION = re.compile(r"v=(\d+)$")


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the session's ``spark.checkpoint.dir``.

    The checkpoint folder is the shared location the cluster names for
    materialised intermediate data, so outputs written here survive the loss
    of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return f"{base.rstrip('/')}/tabstat/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the storage that Spark would look for it in."""
    fs, jvm = _fs(spark, path)
    return fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path)).toString()


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, jvm = _fs(spark, pattern)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
    return [] if found is None else [s.getPath().toString() for s in found]


def _committed_versions(spark: SparkSession, location: str) -> list[int]:
    out = []
    for marker in _glob(spark, f"{location.rstrip('/')}/v=*/_SUCCESS"):
        m = _VERSION.search(marker.rsplit("/", 1)[0])
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def _next_version(spark: SparkSession, location: str) -> int:
    taken = [
        int(m.group(1))
        for p in _glob(spark, f"{location.rstrip('/')}/v=*")
        if (m := _VERSION.search(p))
    ]
    return max(taken, default=0) + 1


def _version_path(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/v={version:012d}"


def write_version(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of the table at ``location``."""
    spark = df.sparkSession
    path = _version_path(location, _next_version(spark, location))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version_path(spark: SparkSession, location: str) -> str | None:
    """Path of the newest committed version, or None for an empty table."""
    versions = _committed_versions(spark, location)
    return _version_path(location, versions[-1]) if versions else None


def read_latest(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """The table's current content (its newest committed version)."""
    path = latest_version_path(spark, location)
    if path is None:
        raise FileNotFoundError(f"no committed version under {location}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def latest_per_key(df: DataFrame, key: list[str] | str, order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows equal in key and ordering value must be identical copies; any one of
    them is kept.  Planned as a hash exchange on the key with a partial
    group limit on the map side, so exact copies are dropped before they are
    shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
