import csv
import random

import pytest
from pyspark.sql import functions as F

from cinesift.functions.columns import parse_vector_text, vector_text
from tests.compare import rows
from cinesift.session import new_work_path
from cinesift.sources import read_table
from cinesift.sources.csv_records import read_csv_records
from cinesift.sources.tables import read_catalog_csv, read_ratings_csv


def test_catalog_csv_round_trip(spark, sf001):
    feed = read_table(spark, sf001, "catalog_feed")
    path = new_work_path(spark, "catalog_csv")
    feed.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    back = read_catalog_csv(spark, path)
    assert back.columns == feed.columns
    blank_to_null = [F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                     for c, t in feed.dtypes]
    assert rows(back.toPandas()) == rows(feed.select(*blank_to_null).toPandas())


def test_ratings_csv_reads_source_columns(spark, sf001):
    feed = read_table(spark, sf001, "rating_feed")
    path = new_work_path(spark, "ratings_csv")
    (feed.select(F.col("ml_user_id").alias("userId"), F.col("ml_movie_id").alias("movieId"), "rating",
                 F.col("rated_epoch").alias("timestamp"))
     .coalesce(1).write.option("header", True).csv(path))
    back = read_ratings_csv(spark, path)
    assert back.count() == feed.count()
    cols = ["ml_user_id", "ml_movie_id", "rating", "rated_epoch"]
    assert rows(back.select(*cols).toPandas()) == rows(feed.select(*cols).toPandas())


def test_vector_text_round_trip(spark):
    df = spark.createDataFrame([([0.25, -1.5, 3.0],), (None,)], "v array<float>")
    back = df.select(parse_vector_text(vector_text("v"), 3).alias("v")).collect()
    assert back[0].v == [0.25, -1.5, 3.0] and back[1].v is None
    bad = spark.createDataFrame([("[1, 2, x]",), ("nan",), ("[]",), ("[1,2]",), (" [ 1 , 2 , 3 ] ",)], "t string")
    got = [r.v for r in bad.select(parse_vector_text("t", 3).alias("v")).collect()]
    assert got == [None, None, None, None, [1.0, 2.0, 3.0]]


# Made-up fields with everything that quoting has to keep.
FIELDS = ["a", "NA", " x ", "l1\nl2", 'q"uo"te', '"', "c,d", "\n", "", "\u00e9\r\nz", "\\", 'a\\"b', "#c", "null", "  ", '"\n"', ",\n,"]


@pytest.mark.parametrize("end,encoding", [("\n", "utf-8-sig"), ("\r\n", "utf-8")])
def test_csv_files_are_read_by_many_tasks(spark, tmp_path, end, encoding):
    draw = random.Random(3)
    rows = [[str(i), *draw.choices(FIELDS, k=3)] for i in range(2000)]
    for name, own in (("1.csv", rows[:1500]), ("2.csv", rows[1500:])):
        with open(tmp_path / name, "w", encoding=encoding, newline="") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerows([["i", "a", "b", "c"], *own])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        found = read_csv_records(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        got = [[r.i, r.a, r.b, r.c] for r in found.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == [[x or None for x in row] for row in rows]
