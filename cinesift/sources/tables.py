"""Typed readers for the service's stored tables and incoming files.

Every table has a declared schema. Readers select and cast to it, so a column that arrives as a
wider or narrower type still lands as declared, and Catalyst keeps pruning columns and pushing
filters into the Parquet scan (a cast projection does not block either).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.sources.csv_records import read_csv_records

EMBEDDING = T.ArrayType(T.FloatType())

SCHEMAS: dict[str, T.StructType] = {
    # stored catalog
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("ml_movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("title_ko", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("genres", T.StringType()),
        T.StructField("click_count", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("search_text", T.StringType()),
        T.StructField("embedding", EMBEDDING),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    # accounts
    "app_users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    # stored ratings, one row per (user_id, movie_id)
    "ratings": T.StructType([
        T.StructField("rating_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampNTZType()),
    ]),
    # raw action stream, not yet validated; replays share a log_id
    "action_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("rating_value", T.DoubleType()),
        T.StructField("genres", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]),
    # incoming catalog file, as the file reader left it
    "catalog_feed": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("ml_movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("title_ko", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("release_year", T.DoubleType()),
        T.StructField("tmdb_id", T.DoubleType()),
        T.StructField("genres", T.StringType()),
        T.StructField("search_text", T.StringType()),
        T.StructField("embedding", T.StringType()),
    ]),
    # incoming ratings file with source ids
    "rating_feed": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("ml_user_id", T.LongType()),
        T.StructField("ml_movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_epoch", T.LongType()),
    ]),
    # published recommendation rows of several batch runs
    "rec_batches": T.StructType([
        T.StructField("rec_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("batch_run_at", T.TimestampNTZType()),
    ]),
    "search_requests": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("q", T.StringType()),
        T.StructField("req_limit", T.IntegerType()),
        T.StructField("mode", T.StringType()),
        T.StructField("embedding", EMBEDDING),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "signups": T.StructType([
        T.StructField("signup_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "profile_edits": T.StructType([
        T.StructField("edit_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("edited_at", T.TimestampNTZType()),
    ]),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types; missing ones become typed nulls."""
    have = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``<root>/<name>.parquet`` with its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, root, n) for n in names)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV file (see :func:`read_csv_records`) into the catalog_feed shape.

    Columns may come in any order; missing ones are null and extra ones are ignored. Without a
    ``line_no`` column, lines are numbered in file order.
    """
    raw = read_csv_records(spark, path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in raw.columns
                        else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["catalog_feed"].fields])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings CSV file with ``userId, movieId, rating`` (and an optional ``timestamp``)."""
    raw = read_csv_records(spark, path)
    ts = F.col("timestamp").try_cast("bigint") if "timestamp" in raw.columns else F.lit(None).cast("bigint")
    return raw.select(
        "line_no",
        F.col("userId").try_cast("bigint").alias("ml_user_id"),
        F.col("movieId").try_cast("bigint").alias("ml_movie_id"),
        F.col("rating").try_cast("double").alias("rating"),
        ts.alias("rated_epoch"),
    )
