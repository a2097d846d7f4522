"""Rating operators: upserts, the training set, mean ratings, click counts and user-movie state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.operators.ids import assign_ids, max_id

RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rated_at"]
PAIR = ["user_id", "movie_id"]


def last_write_per_pair(changes: DataFrame) -> DataFrame:
    """Of accepted RATING events, the one with the largest log_id per (user_id, movie_id).

    Writes arrive in id order, so the largest id wins even when its time is earlier. A max of a
    struct is a partial aggregate, so a pair with very many events is reduced before the shuffle.
    """
    return (changes.groupBy(*PAIR)
            .agg(F.max(F.struct("log_id", "rating_value", "logged_at")).alias("_w"))
            .select(*PAIR, F.col("_w.rating_value").alias("rating"), F.col("_w.logged_at").alias("rated_at")))


def upsert_ratings(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply rating changes (accepted RATING events) to stored ratings.

    The last write per pair replaces rating and rated_at; pairs without changes keep their row;
    existing pairs keep their rating_id and new pairs get ids above the current largest one.
    """
    last = last_write_per_pair(changes)
    stored = ratings.select(*RATING_COLUMNS)
    changed = last.select(*PAIR, F.col("rating").alias("_new"), F.col("rated_at").alias("_new_at"),
                          F.lit(True).alias("_chg"))
    merged = stored.join(changed, PAIR, "full")
    chg = F.col("_chg").isNotNull()
    existing = (merged.filter(F.col("rating_id").isNotNull())
                .select("rating_id", *PAIR,
                        F.when(chg, F.col("_new")).otherwise(F.col("rating")).alias("rating"),
                        F.when(chg, F.col("_new_at")).otherwise(F.col("rated_at")).alias("rated_at")))
    new = merged.filter(F.col("rating_id").isNull()).select(
        *PAIR, F.col("_new").alias("rating"), F.col("_new_at").alias("rated_at"))
    start = max_id(stored, "rating_id")
    new = assign_ids(new, [F.col("user_id"), F.col("movie_id")], start, "rating_id")
    return existing.unionByName(new.select(*RATING_COLUMNS))


def training_ratings(ratings: DataFrame, rating_events: DataFrame) -> DataFrame:
    """Newest rating per (user, movie) over stored ratings and accepted RATING events.

    Latest time wins; on equal time an event beats a stored row and a larger log_id a smaller one;
    a null time counts as the oldest. One partial max of a struct per pair.
    """
    stored = ratings.select(*PAIR, F.col("rated_at").alias("t"), F.lit(0).alias("src"),
                            F.lit(None).cast("bigint").alias("log_id"), "rating")
    events = rating_events.select(*PAIR, F.col("logged_at").alias("t"), F.lit(1).alias("src"), "log_id",
                                  F.col("rating_value").alias("rating"))
    both = stored.unionByName(events)
    key = F.struct(F.col("t").isNotNull().alias("has_t"), "t", "src",
                   F.coalesce("log_id", F.lit(-1).cast("bigint")).alias("log_id"), "rating")
    return (both.groupBy(*PAIR).agg(F.max(key).alias("_k"))
            .select(*PAIR, F.col("_k.rating").cast("double").alias("rating")))


def movie_avg_rating(ratings: DataFrame) -> DataFrame:
    """Plain mean and count of ratings per rated movie (no minimum count, no smoothing)."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           F.avg("rating").alias("avg_rating"))


def refresh_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies with avg_rating recomputed from ratings; unrated movies keep their stored value.

    Ratings of movies absent from ``movies`` are ignored (left join from movies).
    """
    means = movie_avg_rating(ratings).select("movie_id", F.col("avg_rating").alias("_avg"))
    cols = [F.coalesce("_avg", "avg_rating").alias("avg_rating") if c == "avg_rating" else F.col(c)
            for c in movies.columns]
    return movies.join(means, "movie_id", "left").select(*cols)


def click_counts(accepted: DataFrame) -> DataFrame:
    """Accepted CLICK events per movie (accepted events are already one per log_id)."""
    return (accepted.filter(F.col("action_type") == "CLICK").groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("_clicks")))


def refresh_click_count(movies: DataFrame, accepted: DataFrame) -> DataFrame:
    """Movies with click_count set to their number of accepted CLICK events, 0 when none."""
    cols = [F.coalesce("_clicks", F.lit(0)).cast("bigint").alias("click_count") if c == "click_count"
            else F.col(c) for c in movies.columns]
    return movies.join(click_counts(accepted), "movie_id", "left").select(*cols)


def user_movie_state(accepted: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (user, movie) acted on: the current rating (or null) and whether any LIKE exists."""
    liked = (accepted.groupBy(*PAIR)
             .agg(F.max(F.col("action_type") == "LIKE").alias("liked")))
    return (liked.join(ratings.select(*PAIR, "rating"), PAIR, "left")
            .select(*PAIR, "rating", "liked"))


def popular(movies: DataFrame, limit: int, extra: list[str] | None = None) -> DataFrame:
    """The ``limit`` movies with the largest avg_rating, then click_count, then smallest movie_id.

    Nulls sort below every number. ``orderBy(...).limit(k)`` plans as a per-partition top-k
    (``TakeOrderedAndProject``): each task keeps ``k`` rows, so the final merge handles
    ``k * partitions`` rows whatever the catalog size.
    """
    order: list[Column] = [F.col("avg_rating").desc_nulls_last(), F.col("click_count").desc_nulls_last(),
                           F.col("movie_id").asc()]
    top = movies.orderBy(*order).limit(limit)
    # at most ``limit`` rows remain, so this final numbering is bounded
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
