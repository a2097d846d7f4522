"""Reading CSV files whose quoted fields may hold line breaks, many tasks to a file.

Tasks read a file's lines split by split. A line begins a record if an even number of quotes comes before
it, which each split's number of quotes tells the splits after it. Lines of one record are then joined,
also across splits, and parsed.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.session import new_work_path


def _record_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, record, single, value``: each line, the line where its record begins, and if that is all of it."""
    place, quotes = ["file", "block"], F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value", quotes.alias("quotes"))
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each split of a file, whatever its length.
    splits = lines.groupBy(*place).agg(F.count(F.lit(1)).alias("lines"), F.sum("quotes").alias("quotes")).select(
        *place, F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("quotes").over(earlier.partitionBy("file").orderBy("block")), F.lit(0)).alias("quotes_before"))
    inside = Window.partitionBy(*place).orderBy("at")
    before = F.coalesce(F.sum("quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stored = new_work_path(spark, "csv-lines")
    (lines.join(F.broadcast(splits), place)
     .withColumn("begins", (before + F.col("quotes_before")) % 2 == 0)
     .withColumn("line", F.col("lines_before") + F.row_number().over(inside))
     .withColumn("record", F.max(F.when(F.col("begins"), F.col("line"))).over(inside))
     .select(*place, "line", "record", (F.col("begins") & (F.col("quotes") % 2 == 0)).alias("single"), "value")
     .write.parquet(stored))
    lines = spark.read.parquet(stored)
    last = lines.groupBy(*place).agg(F.max("record").alias("last")).select(*place, F.max("last").over(earlier).alias("last"))
    return lines.join(F.broadcast(last), place).select("file", "line", F.coalesce("record", "last").alias("record"), "single", "value")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` and a string column for each name in the header (which may name its own ``line_no``).

    ``path`` is a file or a folder of files with the same header, in UTF-8 with or without a byte order
    mark; lines end in LF or CRLF. Fields may be quoted, with quotes inside doubled, and keep their line
    breaks, quotes, commas and outer spaces; an empty one is null. ``line_no`` is the line where a record begins, counted from
    1 over all files by name, headers included. Blank lines are left out.
    """
    lines = _record_lines(spark, path)
    parts = F.array_sort(F.collect_list(F.struct("line", "value")))
    joined = lines.where("not single").groupBy("record").agg(
        F.min("file").alias("file"), F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("value"))
    records = lines.where("single").select("record", "file", "value").unionByName(joined)
    headers = records.join(records.groupBy("file").agg(F.min("record").alias("record")), ["file", "record"])
    header = headers.orderBy("record").first()
    if header is None:
        return spark.createDataFrame([], "line_no bigint")
    text: Column = F.col("value")
    if header.value.endswith("\r"):
        text = F.regexp_replace("value", r"\r\z", "")
    names = next(csv.reader([header.value.removeprefix("﻿").rstrip("\r")]))
    schema = ", ".join(f"`{name}` string" for name in names)
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}
    fields = (records.join(F.broadcast(headers.select("record")), "record", "left_anti")
              .select(F.col("record").alias("line_no"), text.alias("value")).where("value != ''")
              .select("line_no", F.from_csv("value", schema, options).alias("x")))
    values = [F.nullif(F.col("x")[name], F.lit("")).alias(name) for name in names]
    return fields.select(*([] if "line_no" in names else ["line_no"]), *values)
