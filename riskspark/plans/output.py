"""Where jobs write their tables, and how a result is materialized.

Jobs write under ``out`` when given, else under the session's warehouse
folder (``spark.sql.warehouse.dir``), which on a cluster is shared storage.
Writes go through the versioned sinks, so a stopped run never leaves a
partial table behind.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..sources import sinks


def output_root(spark: SparkSession, out: str | None) -> str:
    if out:
        return out
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{warehouse.rstrip('/')}/riskspark"


def materialize(df: DataFrame, name: str, out: str | None = None, run_id: str | None = None,
                run_at=None, year: int | None = None) -> DataFrame:
    """Stamp, publish and read back a table; the stamp is left off the returned rows.

    ``year`` publishes into that payment year's slot only, replacing it and
    leaving the other years' files alone.
    """
    spark = df.sparkSession
    root = output_root(spark, out)
    run_id = run_id or sinks.new_run_id()
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    path = sinks.publish(sinks.stamp(df, run_at), root, name, run_id, year)
    return spark.read.parquet(path).drop("run_at")
