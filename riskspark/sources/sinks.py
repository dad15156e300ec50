"""Versioned table sinks that survive a stop in the middle of a write.

A published table lives under ``{root}/{name}``. Each write goes to a fresh
attempt folder ``_data/{run_id}-{attempt}``; only when Spark has committed
every file does the writer create an empty marker ``_commits/{seq}-{attempt folder}``,
whose name is all it says, so that no marker is ever half written. Readers follow the newest marker, so a stopped run
leaves the previous version in place and a rerun simply writes a new
attempt. Nothing is ever deleted, so old versions stay readable until an
operator prunes them.

Tables with a ``payment_year`` can be published per year: each year is its
own versioned slot under ``payment_year={year}``, so replacing one year
never touches the files of another. A version of the whole table replaces all
years written before it, and a year written later replaces that year in it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def file_version(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Full path, size and time of change of a file or folder."""
    fs, hpath, _ = _fs(spark, path)
    status = fs.getFileStatus(hpath)
    return status.getPath().toString(), status.getLen(), status.getModificationTime()


def _write_marker(spark: SparkSession, folder: str, name: str) -> None:
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), False).close()


def stamp(df: DataFrame, run_at) -> DataFrame:
    """Add the run timestamp column ``run_at``."""
    return df.withColumn("run_at", F.lit(run_at).cast("timestamp"))


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def _slot(root: str, name: str, year: int | None) -> str:
    base = f"{root.rstrip('/')}/{name}"
    return base if year is None else f"{base}/payment_year={int(year)}"


def publish(df: DataFrame, root: str, name: str, run_id: str, year: int | None = None) -> str:
    """Write ``df`` as the new current version of a table (or of one year)."""
    spark = df.sparkSession
    slot = _slot(root, name, year)
    attempt = f"{run_id}-{uuid.uuid4().hex[:8]}"
    data_path = f"{slot}/_data/{attempt}"
    df.write.mode("errorifexists").parquet(data_path)
    seq = f"{time.time_ns():020d}"
    _write_marker(spark, f"{slot}/_commits", f"{seq}-{attempt}")
    return data_path


def _current(spark: SparkSession, slot: str) -> tuple[str, str] | None:
    """The write sequence and data folder of a slot's newest version."""
    markers = _list_names(spark, f"{slot}/_commits")
    if not markers:
        return None
    seq, attempt = markers[-1].split("-", 1)
    return seq, f"{slot}/_data/{attempt}"


def current_path(spark: SparkSession, root: str, name: str, year: int | None = None) -> str | None:
    newest = _current(spark, _slot(root, name, year))
    return newest and newest[1]


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """Read the current version of a table: the newest whole one with each year written since."""
    whole = _current(spark, _slot(root, name, None))
    years = {y: _current(spark, _slot(root, name, y)) for y in published_years(spark, root, name)}
    later = {y: v[1] for y, v in years.items() if v and (whole is None or v[0] > whole[0])}
    parts = [spark.read.parquet(path) for path in later.values()]
    if whole is not None:
        kept = spark.read.parquet(whole[1])
        if later:
            kept = kept.where(~F.coalesce(F.col("payment_year").isin(*later), F.lit(False)))
        parts.insert(0, kept)
    if not parts:
        return None if schema is None else spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def published_years(spark: SparkSession, root: str, name: str) -> list[int]:
    names = _list_names(spark, _slot(root, name, None))
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("payment_year="))
