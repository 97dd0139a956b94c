"""Helpers for staging intermediate tables in shared storage and handling skewed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from eventfeat.functions import Sql, named
from eventfeat.sources.folders import generate_unique_name, resolve_work_dir

MAX_BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` as a new Parquet table in the shared work directory and read it back.

    The table survives executor loss and truncates the lineage. Upstream shuffle files are cleaned
    up immediately, so a job's disk usage is that of its largest step, not the sum of all steps.
    """
    spark = rows.sparkSession
    staging_dir = (
        resolve_work_dir(spark, None) / "staged" / f"{name}-{generate_unique_name()}"
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(staging_dir.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(staging_dir.pattern)


def broadcast_if_small(table: DataFrame, row_bytes: Sql = "64") -> DataFrame:
    """Add a broadcast hint if a staged table's measured size allows; otherwise joins shuffle it."""
    total_bytes = table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return broadcast(table) if total_bytes <= MAX_BROADCAST_BYTES else table


def per_key(rows: DataFrame, key: str, **aggregates: Sql) -> DataFrame:
    """Aggregate to one row per key, suitable for joining back to rows with skewed keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. The key is therefore
    selected through an aggregate, which forces Spark to reshuffle the small result.
    """
    grouped = rows.groupBy(col(key).alias("grouping_key"))
    return grouped.agg(*named({key: f"max({key})"}, **aggregates)).drop("grouping_key")
