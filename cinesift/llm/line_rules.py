"""Quality rules, with boilerplate found by how many of a host's documents share a line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import new_work_path

WORD = r"[^ \t-\r]+"
SYMBOL = r"[#*$%&|<>]"


def _repeat_words():
    """Words inside windows that occur again, from sorted window hashes with their positions."""
    again = F.filter("placed", lambda e, i: (
        (i > 0) & (F.get("placed", i - 1)["hash"] == e["hash"]) | F.coalesce(F.get("placed", i + 1)["hash"] == e["hash"], F.lit(False))))
    return F.sort_array(F.transform(again, lambda e: e["at"]))


def document_rules(docs: DataFrame, host: str = "source", width: int = 5, max_share: float = 0.01,
                   min_documents: int = 20, min_left: float = 0.2, min_words: int = 10,
                   max_repeated: float = 0.2) -> DataFrame:
    """Word, symbol, repetition and boilerplate figures of every document, and whether it is kept.

    A line (trimmed, lower-cased) is boilerplate if more than ``min_documents`` and more than
    ``max_share`` of a host's documents have it; documents with the same text count once, since
    copies are no sign of boilerplate. A document fails with under ``min_words`` words, with more
    than ``max_repeated`` of its words in repeated windows of ``width`` words, or if boilerplate
    leaves under ``min_left`` of its characters.

    Null and empty texts have no words and fail; null hosts are one host. Repeated rows give a row
    each, an empty table none. Columns other than ``doc_id``, ``text`` and the host are ignored.
    """
    spark = docs.sparkSession
    base = docs.select(F.col("doc_id").cast("bigint"), F.col(host).cast("string").alias("host"),
                       F.coalesce("text", F.lit("")).alias("text"))
    parts = base.select(
        "doc_id", "host", F.xxhash64("text").alias("content"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOL, ""))).cast("bigint").alias("n_symbols"),
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    hashed = parts.select(
        "doc_id", "host", "content", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(F.xxhash64(F.lower(F.trim(x))).alias("line"),
                                                F.length(x).alias("chars"))).alias("lines"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("words"))
    windows = hashed.withColumn("windows", F.when(F.size("words") >= width, F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - (width - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *(F.get("words", i + k) for k in range(1, width))))).otherwise(F.array().cast("array<bigint>")))
    placed = windows.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))))
    covered = placed.withColumn("again", _repeat_words()).withColumn("n_repeat_words", F.coalesce(F.aggregate(
        F.transform("again", lambda x, i: F.least(F.coalesce(F.get("again", i + 1) - x, F.lit(width)), F.lit(width))),
        F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint"))
    path = new_work_path(spark, "document-rules")
    (covered.select("doc_id", "host", "content", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "lines", F.monotonically_increasing_id().alias("row")).write.parquet(path))
    rows = spark.read.parquet(path)

    lines = rows.select("row", "host", "content", F.explode("lines").alias("l")).select("row", "host", "content", "l.*")
    hosts = rows.groupBy("host").agg(F.countDistinct("content").alias("documents"))
    common = (lines.groupBy("host", "line").agg(F.countDistinct("content").alias("having"))
              .where(F.col("having") > min_documents)
              .join(hosts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h")))
              .where(F.col("having") > F.col("documents") * max_share)
              .select(F.col("host").alias("h"), F.col("line").alias("common")))
    removed = (lines.join(common, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("common")))
               .groupBy("row").agg(F.sum("chars").alias("removed_chars"), F.count(F.lit(1)).alias("removed_lines")))
    chars = F.aggregate("lines", F.lit(0).cast("bigint"), lambda a, x: a + x["chars"])
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeated).cast("decimal(9,6)"))
    left = chars - F.coalesce("removed_chars", F.lit(0))
    return (rows.join(removed, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (left >= chars * min_left)).alias("kept"),
                    F.coalesce("removed_lines", F.lit(0)).alias("n_removed_lines")))
