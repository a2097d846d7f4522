"""Snapshot writes: every job writes its new table to a fresh folder, never over a path being read.

A merge in this library is a pure function ``(old, changes) -> new``; the new table goes to a new
folder and later jobs read it from there. This keeps re-runs and retried tasks safe: a retried
write replaces only the folder that the same run created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   sort_within: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to ``path`` (a fresh folder by default) and return the path."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_snapshot(df_or_spark, path: str) -> DataFrame:
    """Read back a snapshot written by :func:`write_snapshot`."""
    spark = df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    return spark.read.parquet(path)
