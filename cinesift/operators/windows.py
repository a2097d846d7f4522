"""Window building blocks shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strict_prefix_max(df: DataFrame, keys: Sequence[str], order_col: str, value: Column, chunk: Column,
                      out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same ``keys`` whose ``order_col`` is strictly
    smaller than this row's (null when there is none).

    ``order_col`` must be integral. The scan runs in two levels so that one very large key never
    lands in a single task: rows are cut into chunks by ``chunk`` (a column that never decreases as
    ``order_col`` grows, e.g. a day number or an id range), each chunk is scanned on its own, and
    the maxima of all earlier chunks come from a small per-chunk table.
    """
    keys = list(keys)
    d = df.withColumn("_chunk", chunk).withColumn("_val", value)
    w_local = (Window.partitionBy(*keys, "_chunk").orderBy(order_col)
               .rangeBetween(Window.unboundedPreceding, -1))
    local = d.withColumn("_local", F.max("_val").over(w_local))
    totals = d.groupBy(*keys, "_chunk").agg(F.max("_val").alias("_tot"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("_before", F.max("_tot").over(w_chunks)).drop("_tot")
    return (local.join(before, keys + ["_chunk"], "left")
            .withColumn(out, F.greatest("_local", "_before"))
            .drop("_chunk", "_val", "_local", "_before"))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (``order`` must be a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Rank rows 1.. within ``keys`` by ``order`` and keep the first ``k`` (all when ``k`` is None).

    ``row_number`` followed by a filter on it is planned by Spark as a per-group limit
    (``WindowGroupLimit``) ahead of the shuffle, so only ``k`` rows per group and partition travel.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked
