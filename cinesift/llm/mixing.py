"""Mixing sources to target weights by thresholds on a hash of each document.

Every source gets a share of the budget by its weight, bounded by how often a document may repeat.
Which documents give it is decided by a hash: token sums by source and hash bucket show in which
bucket the budget runs out, and only that bucket is looked at more closely. No documents are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.session import new_work_path

WORD = r"[^ \t-\r]+"
#: Leading bits of the hash that each pass tells apart; a pass sees at most 2^14 buckets a source.
PASSES = (12, 24, 36, 50, 64)
#: Sources up to which their limits go to every task; with more, documents are shuffled by source.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Weights repeat over the sources in code point order, null last. Targets share ``budget`` times
    all sizes by weight; none exceeds ``repeats`` times its source's size, and what one can't take
    goes to the others by weight. The table has a row for each source, so one task can rank it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.row_number().over(in_order) - 1) % len(weights) + 1)
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    every, before = Window.partitionBy(), filling.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
              .withColumn("fills_at", F.col("most") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(every) * float(budget)
                                    - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    # Sources fill up in this order; the first that doesn't sets the level for all that follow.
    ranked = ranked.withColumn("turn", F.row_number().over(filling))
    level = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("turn", "level"))).over(every)["level"]
    return ranked.select("source", "source_size",
                         F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def source_limits(docs: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and for each source (``of``) how often all are taken and the hash that ends the rest."""
    spark = docs.sparkSession
    path = new_work_path(spark, "mix-sizes")
    (docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                 F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                 F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("draw")).write.parquet(path))
    rows = spark.read.schema("doc_id bigint, source string, size bigint, draw bigint").parquet(path)

    few = rows.select("source").distinct().count() <= BROADCAST_SOURCES

    def to_join(by_source: DataFrame) -> DataFrame:
        return F.broadcast(by_source) if few else by_source

    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, repeats)
    sources = sources.withColumn("times", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                 .otherwise(0))
    found = sources.select("source", F.lit(0).cast("bigint").alias("prefix"),
                           (F.col("target") - F.col("times") * F.col("source_size")).alias("rest"))
    seen = 0
    for bits in PASSES:
        part = F.shiftright("draw", 64 - bits)
        inside = rows.join(to_join(found.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
        if seen:
            inside = inside.where(F.shiftright("draw", 64 - seen) == F.col("prefix"))
        sums = inside.groupBy("source", part.alias("prefix")).agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("prefix"))
        found = (sums.withColumn("upto", upto).where(F.col("upto") > F.col("rest"))
                 .groupBy("source").agg(F.min_by(F.struct("prefix", "upto", "words", "rest"), "prefix").alias("b"))
                 .select("source", "b.prefix", (F.col("b.rest") - (F.col("b.upto") - F.col("b.words"))).alias("rest"),
                         "b.words"))
        seen = bits
    limits = (sources.join(found.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
              .select(F.col("source").alias("of"), "source_size", "target", "times", "prefix",
                      (F.col("rest") / F.col("words")).alias("part")))
    return rows, to_join(limits)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                repeats: int = 2) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken``: the words that a mix takes of each document.

    Each document is taken whole as often as its source's target allows for all; what is left of the
    target goes to the documents with the smallest hashes. The one at the threshold gives a part of
    its words, so a source's ``taken`` adds up to its target but for rounding. Rows that are equal in
    id and text share that part evenly. The result depends on the rows only, not on their order.

    Null and empty texts have size 0; a null source is a source of its own; an empty table gives no
    rows. Other columns are ignored.
    """
    rows, limits = source_limits(docs, weights, budget, repeats)
    more = (F.when(F.col("draw") < F.col("prefix"), F.col("size"))
            .when(F.col("draw") == F.col("prefix"), F.floor(F.col("size") * F.col("part"))).otherwise(0))
    return (rows.join(limits, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("times") * F.col("size") + more).cast("bigint").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                    repeats: int = 2) -> DataFrame:
    """The documents (all columns), each as often as the mix takes it; the one at a threshold is rounded."""
    _, limits = source_limits(docs, weights, budget, repeats)
    limits = limits.select(F.struct("of", "times", "prefix", "part").alias("_limit"))
    draw = F.xxhash64(F.col("doc_id").cast("bigint"), "text")
    more = F.coalesce((draw < F.col("_limit.prefix")) | (draw == F.col("_limit.prefix")) & (F.col("_limit.part") >= 0.5), F.lit(False))
    times = F.col("_limit.times").cast("int") + more.cast("int")
    return (docs.join(limits, F.col("source").cast("string").eqNullSafe(F.col("_limit.of")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(docs.columns))
