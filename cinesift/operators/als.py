"""Matrix factorisation by alternating least squares (MLlib) and top-n lists from its factors."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.operators.ids import assign_ids
from cinesift.operators.windows import top_k_per_group

ALS_RANK = 10
ALS_ITERATIONS = 10
ALS_REG = 0.1
ALS_SEED = 42
TOP_N = 20
BLOCK = 2048
_INT_MAX = 2**31 - 1


@dataclass
class FactorModel:
    """Factors by the ids of the training set: users ``(user_id, features)``, movies ``(movie_id, features)``."""

    users: DataFrame
    movies: DataFrame


def _numbers(training: DataFrame, column: str) -> DataFrame:
    """``(id, number)``: the ids of a column, numbered from 1 in their order."""
    ids = training.select(F.col(column).alias("id")).distinct()
    return assign_ids(ids, [F.col("id")], 0, "number")


def _fits(training: DataFrame) -> bool:
    both = F.array("user_id", "movie_id")
    least, most = training.agg(F.min(F.array_min(both)), F.max(F.array_max(both))).first()
    return least >= 0 and most <= _INT_MAX


def fit_als(training: DataFrame, rank: int = ALS_RANK, max_iter: int = ALS_ITERATIONS, reg: float = ALS_REG,
            seed: int = ALS_SEED) -> FactorModel | None:
    """Fit explicit-feedback ALS; ``None`` when there are no training rows.

    MLlib takes ids of 32 bits. If an id of the training set doesn't fit, users and movies are numbered
    for the fit and their factors get the ids back.
    """
    data = training.filter(F.col("rating").isNotNull()).select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))
    if data.isEmpty():
        return None
    numbers = None if _fits(data) else {c: _numbers(data, c) for c in ("user_id", "movie_id")}
    for column, known in (numbers or {}).items():
        data = data.join(known.withColumnRenamed("id", column), column).drop(column).withColumnRenamed("number", column)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user_id", itemCol="movie_id",
              ratingCol="rating", implicitPrefs=False, coldStartStrategy="drop", nonnegative=False)
    model = als.fit(data.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int"), "rating"))

    def named(found: DataFrame, column: str) -> DataFrame:
        found = found.select(F.col("id").cast("bigint").alias("number"), "features")
        if numbers is None:
            return found.withColumnRenamed("number", column)
        return found.join(numbers[column], "number").select(F.col("id").alias(column), "features")

    return FactorModel(named(model.userFactors, "user_id"), named(model.itemFactors, "movie_id"))


def factors(model: FactorModel) -> DataFrame:
    """User and movie factors: ``(kind, id, features)``."""
    u = model.users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features")
    m = model.movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "features")
    return u.unionByName(m).select("kind", "id", F.col("features").cast("array<float>").alias("features"))


def top_n(model: FactorModel, n: int = TOP_N, block: int = BLOCK) -> DataFrame:
    """Each trained user's ``n`` best movies by factor dot product: rank 1.. by score desc, movie_id asc.

    Rated movies are not excluded and scores are not clipped. See :func:`top_n_from_factors`.
    """
    return top_n_from_factors(model.users, model.movies, n, block)


def top_n_from_factors(users: DataFrame, movies: DataFrame, n: int = TOP_N, block: int = BLOCK) -> DataFrame:
    """Exact top-``n`` movies per user by dot product of factor vectors, as a blocked product.

    Users and movies are hashed into blocks of at most ``block`` rows. Every (user block, movie
    block) pair is one group of a cogroup keyed by both block numbers: one NumPy product per
    group, which returns each user's best ``n`` (and exact ties) only. A final per-user top-n over
    the blocks gives the exact list; no group grows with the data and no cross product is planned.
    """
    n_users, n_movies = users.count(), movies.count()
    ub = max(1, math.ceil(n_users / block))
    mb = max(1, math.ceil(n_movies / block))
    u = (users.withColumn("_ub", F.pmod(F.xxhash64("user_id"), F.lit(ub)).cast("int"))
         .withColumn("_mb", F.explode(F.sequence(F.lit(0), F.lit(mb - 1)))))
    m = (movies.withColumn("_mb", F.pmod(F.xxhash64("movie_id"), F.lit(mb)).cast("int"))
         .withColumn("_ub", F.explode(F.sequence(F.lit(0), F.lit(ub - 1)))))

    def best(ug: pd.DataFrame, mg: pd.DataFrame) -> pd.DataFrame:
        if ug.empty or mg.empty:
            return pd.DataFrame({"user_id": pd.Series(dtype="int64"), "movie_id": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype="float64")})
        uf = np.stack([np.asarray(v, dtype=np.float64) for v in ug["features"]])
        mf = np.stack([np.asarray(v, dtype=np.float64) for v in mg["features"]])
        s = uf @ mf.T
        if s.shape[1] > n:
            kth = -np.partition(-s, n - 1, axis=1)[:, n - 1]
            keep = s >= kth[:, None]
        else:
            keep = np.ones_like(s, dtype=bool)
        ui, mi = np.nonzero(keep)
        return pd.DataFrame({"user_id": ug["user_id"].to_numpy()[ui], "movie_id": mg["movie_id"].to_numpy()[mi],
                             "score": s[ui, mi]})

    cands = (u.groupBy("_ub", "_mb").cogroup(m.groupBy("_ub", "_mb"))
             .applyInPandas(best, "user_id bigint, movie_id bigint, score double"))
    ranked = top_k_per_group(cands, ["user_id"], [F.col("score").desc(), F.col("movie_id").asc()], n)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score")


def stamp_batch(lists: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Recommendation rows of one run: ``(user_id, rank, movie_id, score, batch_run_at)``."""
    return lists.select("user_id", "rank", "movie_id", "score",
                        F.lit(run_at).cast("timestamp_ntz").alias("batch_run_at"))


def predictions(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, movie_id, ...) whose user and movie the model knows, with its ``prediction``."""
    product = F.aggregate(F.zip_with("_u", "_m", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    return (pairs.join(model.users.withColumnRenamed("features", "_u"), "user_id")
            .join(model.movies.withColumnRenamed("features", "_m"), "movie_id")
            .withColumn("prediction", product).drop("_u", "_m"))


def training_rmse(model: FactorModel, training: DataFrame) -> tuple[float, float]:
    """(RMSE of the model, RMSE of predicting the global mean) on the training rows."""
    mean = training.agg(F.avg("rating")).first()[0]
    row = predictions(model, training.filter(F.col("rating").isNotNull())).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("m"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("b")).first()
    return float(row["m"]), float(row["b"])
