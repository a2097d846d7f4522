"""What users did with what they were shown, and what they like together.

All operators take accepted events of the action log, one per ``log_id``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.columns import half_up9, ntz_micros, round9
from cinesift.operators.windows import strict_prefix_max, top_k_per_group

_SECOND_US = 1_000_000
_DAY_US = 86_400 * _SECOND_US
# Pairs of one user's movies, about, that are counted together.
_PAIRS = 16_000_000


def also_liked(accepted: DataFrame, k: int = 10) -> DataFrame:
    """``movie_id, rank, other_movie_id, shared, score``: the ``k`` movies liked most often by the same users.

    ``score`` is the cosine of the two sets of users: shared / sqrt(users of one * users of the other).
    Movies are dealt into blocks, and the pairs between two blocks are counted in one group. So each user's
    movies of a block and each movie's best partners in a block are shuffled, never the far more pairs.
    """
    likes = accepted.where("action_type = 'LIKE'").select("user_id", "movie_id").distinct()
    n_pairs = likes.groupBy("user_id").count().agg(F.sum(F.col("count").cast("double") ** 2)).first()[0] or 0
    blocks = max(1, math.ceil(math.sqrt(n_pairs / _PAIRS)))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int")
    parts = (likes.groupBy("user_id", block.alias("block")).agg(F.collect_list("movie_id").alias("movies"))
             .groupBy("user_id").agg(F.collect_list(F.struct("block", "movies")).alias("parts")))
    met = (parts.select("parts", F.explode("parts").alias("a"))
           .select("a", F.explode(F.filter("parts", lambda b: b["block"] >= F.col("a.block"))).alias("b"))
           .select(F.col("a.block").alias("_a"), F.col("b.block").alias("_b"), F.col("a.movies").alias("a"), F.col("b.movies").alias("b")))
    users = (likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
             .select("movie_id", "n", block.alias("_own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other"))
             .select(F.least("_own", "_other").alias("_a"), F.greatest("_own", "_other").alias("_b"), "movie_id", "n"))

    def count(key: tuple[pa.Scalar, ...], lists: pa.Table, n: pa.Table) -> pa.Table:
        return _liked_together(lists, n, key[0] == key[1], k)

    best = met.groupBy("_a", "_b").cogroup(users.groupBy("_a", "_b")).applyInArrow(
        count, "movie_id bigint, other_movie_id bigint, shared bigint, score double")
    ranked = top_k_per_group(best, ["movie_id"], [round9(F.col("score")).desc(), F.col("other_movie_id")], k)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "other_movie_id", "shared", "score")


def _liked_together(lists: pa.Table, users: pa.Table, same_block: bool, k: int) -> pa.Table:
    """Each movie's best ``k`` partners between two blocks, from every user's movies ``a`` and ``b`` of them."""
    order = np.argsort(users["movie_id"].to_numpy())
    movie, n = users["movie_id"].to_numpy()[order], users["n"].to_numpy()[order]
    found = []
    if lists.num_rows:
        a, b = (lists[side].combine_chunks() for side in "ab")
        (a, from_a, size_a), (b, from_b, size_b) = (
            (np.searchsorted(movie, x.flatten().to_numpy()), x.offsets.to_numpy()[:-1] - x.offsets[0].as_py(), x.value_lengths().to_numpy())
            for x in (a, b))
        # Every movie of a list meets the user's whole other list.
        width = np.repeat(size_b, size_a)
        ends = np.cumsum(width, dtype=np.int64)
        other = b[np.arange(ends[-1]) - np.repeat(ends - width - np.repeat(from_b, size_a), width)]
        pair = np.repeat(a, width) * len(movie) + other
        if same_block:
            pair = pair[pair // len(movie) < other]
        pair, shared = np.unique(pair, return_counts=True)
        a, b = np.divmod(pair, len(movie))
        score = shared / np.sqrt(n[a] * n[b])
        rounded = half_up9(score)
        for one, two in ((a, b), (b, a)):
            order = np.lexsort((two, -rounded, one))
            first = np.searchsorted(one[order], one[order])
            best = order[np.arange(len(order)) - first < k]
            found.append((movie[one[best]], movie[two[best]], shared[best], score[best]))
    columns = map(np.concatenate, zip(*found)) if found else ([], [], [], [])
    return pa.table(dict(zip(("movie_id", "other_movie_id", "shared", "score"), columns)), schema=pa.schema(
        [("movie_id", pa.int64()), ("other_movie_id", pa.int64()), ("shared", pa.int64()), ("score", pa.float64())]))


def clicks_on_results(results: DataFrame, accepted: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """``query_id, movie_id, clicks``: clicks of each search result by its user within the time after the search.

    ``results`` hold ``(query_id, movie_id, user_id, requested_at)``. A click counts for the latest search
    before it, then the largest query_id. Searches and clicks meet by user, movie and stretches of time as
    long as the window, so a pair with a long history joins only what lies close together.
    """
    window = window_seconds * _SECOND_US
    shown = results.select("query_id", "movie_id", "user_id", ntz_micros("requested_at").alias("_shown"))
    shown = shown.withColumn("_part", F.explode(F.array(*[F.floor(F.col("_shown") / window) + k for k in (0, 1)])))
    clicks = (accepted.where("action_type = 'CLICK'").select("log_id", "movie_id", "user_id", ntz_micros("logged_at").alias("_at"))
              .withColumn("_part", F.floor(F.col("_at") / window)))
    after = F.col("_at") - F.col("_shown")
    met = clicks.join(shown, ["user_id", "movie_id", "_part"]).where((after > 0) & (after <= window))
    return (met.groupBy("log_id").agg(F.max_by(F.struct("query_id", "movie_id"), F.struct("_shown", "query_id")).alias("x"))
            .groupBy("x.query_id", "x.movie_id").agg(F.count(F.lit(1)).alias("clicks")))


def click_through(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per (mode, rank): results shown, results clicked, all their clicks, and the share clicked."""
    clicked = F.count("clicks")
    return (results.join(clicks, ["query_id", "movie_id"], "left").groupBy("mode", "rank")
            .agg(F.count(F.lit(1)).alias("shown"), clicked.alias("clicked"), F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
                 (clicked / F.count(F.lit(1))).alias("click_rate")))


def batch_on_show(events: DataFrame, batches: DataFrame) -> DataFrame:
    """Events with ``batch_run_at``, the user's latest batch at or before them; earlier events are left out.

    A backward as-of lookup in one ordered pass over both tables, cut into days so that a very active
    user is spread over many tasks.
    """
    at = ntz_micros(F.col("_at"))
    runs = batches.select("user_id", F.col("batch_run_at").alias("_at"), F.lit(None).cast(events.schema.simpleString()).alias("_e")).distinct()
    both = events.select("user_id", F.col("logged_at").alias("_at"), F.struct(*events.columns).alias("_e")).union(runs)
    # A batch comes before events of the same moment.
    both = both.withColumn("_order", 2 * at + F.isnotnull("_e").cast("int"))
    run: Column = F.when(F.isnull("_e"), F.col("_at"))
    found = strict_prefix_max(both, ["user_id"], "_order", run, F.floor(F.col("_order") / (2 * _DAY_US)), "batch_run_at")
    return found.where("_e is not null and batch_run_at is not null").select("_e.*", "batch_run_at")


def recommendation_engagement(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Per (batch_run_at, rank): entries shown and those with clicks, likes, ratings or any response.

    ``entries`` hold distinct ``(user_id, batch_run_at, rank, movie_id)``, ``events`` the batch on show.
    """
    keys = ["user_id", "movie_id", "batch_run_at"]
    is_a = {name: F.col("action_type") == action for name, action in (("clicked", "CLICK"), ("liked", "LIKE"), ("rated", "RATING"))}
    responses = events.groupBy(*keys).agg(
        *[F.max(is_a[name]).alias(name) for name in is_a],
        F.count(F.when(is_a["rated"], 1)).alias("_n"), F.sum(F.when(is_a["rated"], F.col("rating_value"))).alias("_sum"))
    return (entries.join(responses, keys, "left").groupBy("batch_run_at", "rank").agg(
        F.count(F.lit(1)).alias("shown"), *[F.count(F.when(F.col(name), 1)).alias(name) for name in is_a],
        F.count("clicked").alias("responded"), (F.count("clicked") / F.count(F.lit(1))).alias("response_rate"),
        (F.sum("_sum") / F.nullif(F.sum("_n"), F.lit(0))).alias("mean_rating")))


def profile_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """How far each user's ranking of genres moved between two tables ``(user_id, genre_name, weight)``.

    Both rankings hold the genres that the user has after: by weight (6 decimals), then by name. ``drift``
    is the sum of all moves over its largest possible value. A user without weights before has no drift.
    """
    both = after.join(before.withColumnRenamed("weight", "_before"), ["user_id", "genre_name"], "left")
    # Genres per user are few: at most the genre names of the catalog.
    known = F.collect_list(F.struct((-F.round("weight", 6)).alias("a"), (-F.round(F.coalesce("_before", F.lit(0.0)), 6)).alias("b"), "genre_name"))
    lists = both.groupBy("user_id").agg(known.alias("g"), F.count("_before").alias("_known"))

    def ranking(side: str) -> Column:
        return F.transform(F.array_sort(F.transform("g", lambda x: F.struct(x[side].alias("w"), x["genre_name"].alias("name")))), lambda x: x["name"])

    n, had = F.size("now"), F.col("_known") > 0
    shift = F.aggregate(F.transform("now", lambda name, i: F.abs(i + 1 - F.array_position("then", name))), F.lit(0).cast("bigint"), lambda s, x: s + x)
    return (lists.select("user_id", "_known", ranking("a").alias("now"), ranking("b").alias("then"))
            .select("user_id", n.alias("n_genres"), F.when(had, F.col("then")[0]).alias("top_before"), F.col("now")[0].alias("top_after"),
                    F.when(had, shift).alias("rank_shift"))
            .withColumn("drift", F.when(F.col("n_genres") == 1, F.when(F.col("rank_shift").isNotNull(), F.lit(0.0)))
                        .otherwise(F.col("rank_shift") / F.expr("n_genres * n_genres div 2"))))
