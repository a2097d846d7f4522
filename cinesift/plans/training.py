"""Model jobs: fit the factor model on the newest ratings, export factors, score top-n lists and
publish a fresh batch of recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.operators import als
from cinesift.operators import events as ev
from cinesift.operators import ratings as rt
from cinesift.operators import recommendations as rc
from cinesift.plans.preferences import accepted
from cinesift.session import new_work_path
from cinesift.sources import read_snapshot, read_table, write_snapshot

# Time stamp of the batch published by refresh_recommendations.
RUN_AT = dt.datetime(2026, 7, 1, 4, 0, 0)

_FACTORS = T.StructType([T.StructField("kind", T.StringType()), T.StructField("id", T.LongType()),
                         T.StructField("features", T.ArrayType(T.FloatType()))])
_LISTS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("rank", T.IntegerType()),
                       T.StructField("movie_id", T.LongType()), T.StructField("score", T.DoubleType())])


def _training(spark: SparkSession, root: str) -> DataFrame:
    return rt.training_ratings(read_table(spark, root, "ratings"), ev.rating_history(accepted(spark, root)))


def _fit(spark: SparkSession, root: str):
    training = _training(spark, root)
    path = new_work_path(spark, "training_ratings")
    write_snapshot(training, path)
    training = read_snapshot(spark, path)
    return training, als.fit_als(training)


def fit_als_factors(spark: SparkSession, root: str) -> DataFrame:
    """User and movie factors of the model fitted on the training set (none when it is empty)."""
    _, model = _fit(spark, root)
    if model is None:
        return spark.createDataFrame([], _FACTORS)
    return als.factors(model)


def als_top_n(spark: SparkSession, root: str, n: int = als.TOP_N) -> DataFrame:
    """Each trained user's ``n`` best movies by the fitted factors."""
    _, model = _fit(spark, root)
    if model is None:
        return spark.createDataFrame([], _LISTS)
    return als.top_n(model, n)


def refresh_recommendations(spark: SparkSession, root: str, run_at: dt.datetime = RUN_AT,
                            n: int = als.TOP_N) -> DataFrame:
    """Retrain on the newest ratings and publish a top-``n`` list for every trained user.

    The batch is published over the current lists (users outside it keep theirs) and mean ratings
    are refreshed; both go to new snapshots. With no training rows nothing is published or changed.
    """
    _, model = _fit(spark, root)
    if model is None:
        return spark.createDataFrame([], _LISTS).withColumn("batch_run_at", F.lit(None).cast("timestamp_ntz"))
    batch = als.stamp_batch(als.top_n(model, n), run_at)
    batch_path = new_work_path(spark, "recommendation_batch")
    write_snapshot(batch, batch_path)
    batch = read_snapshot(spark, batch_path)
    current = rc.publish_all(read_table(spark, root, "rec_batches"))
    write_snapshot(rc.publish_batch(current, batch), new_work_path(spark, "recommendations"))
    movies = rt.refresh_avg_rating(read_table(spark, root, "movies"), read_table(spark, root, "ratings"))
    write_snapshot(movies, new_work_path(spark, "movies"))
    return batch
