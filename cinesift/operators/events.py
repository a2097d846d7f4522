"""Action-log operators: validation, id-range scans, previous ratings, event scores and genre weights.

Every operator takes DataFrames and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.functions.columns import (ACTIONS, CLICK_SCORE, LIKE_SCORE, MAX_GENRE_LEN, RATING_FACTOR,
                                        genre_tokens, ntz_micros)
from cinesift.operators.windows import strict_prefix_max

EVENT_COLUMNS = ["log_id", "user_id", "movie_id", "action_type", "rating_value", "genres", "logged_at"]

# Size of the chunks used by the two-level prefix scans of one (user, movie) pair's history.
_DAY_US = 86_400_000_000
_ID_CHUNK = 1 << 20


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per ``log_id``: replays are identical copies of the first delivery."""
    return log.select(*EVENT_COLUMNS).dropDuplicates(["log_id"])


def reject_reason(users: DataFrame, movies: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reject_reason`` to distinct events by the action log's rules.

    The first failing check names the reason, in this order: bad_action, unknown_user,
    unknown_movie, null_genres, long_genre, bad_rating, missing_rating.
    User and movie existence are existence joins against the (deduplicated) key columns; Spark
    broadcasts those key sets when its size statistics allow and shuffles otherwise.
    """
    known_users = users.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    known_movies = movies.select("movie_id").distinct().withColumn("_known_movie", F.lit(True))
    e = (events.join(known_users, "user_id", "left")
         .join(known_movies, "movie_id", "left"))
    action = F.col("action_type")
    rv = F.col("rating_value")
    reason = (F.when(action.isNull() | ~action.isin(*ACTIONS), "bad_action")
              .when(F.col("_known_user").isNull(), "unknown_user")
              .when(F.col("_known_movie").isNull(), "unknown_movie")
              .when(F.col("genres").isNull(), "null_genres")
              .when(F.exists(genre_tokens("genres"), lambda g: F.length(g) > MAX_GENRE_LEN), "long_genre")
              .when(rv.isNotNull() & ~rv.between(0.5, 5.0), "bad_rating")
              .when((action == "RATING") & rv.isNull(), "missing_rating"))
    return (e.withColumn("reject_reason", reason)
            .withColumn("accepted", F.col("reject_reason").isNull())
            .select(*EVENT_COLUMNS, "accepted", "reject_reason"))


def validate_events(log: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Accept or reject each distinct event of the raw log; see :func:`reject_reason`."""
    return reject_reason(users, movies, distinct_events(log))


def accepted_events(log: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """The accepted events of the raw log, one per ``log_id``, with their seven columns."""
    return validate_events(log, users, movies).filter("accepted").select(*EVENT_COLUMNS)


def scan_log_range(log: DataFrame, after: int, upto: int) -> DataFrame:
    """Rows with ``after < log_id <= upto``, one per log_id, unvalidated. The bounds reach the scan."""
    return distinct_events(log.filter((F.col("log_id") > F.lit(after)) & (F.col("log_id") <= F.lit(upto))))


def log_high_water_mark(log: DataFrame) -> DataFrame:
    """One row: the largest log_id over the whole log, 0 when it is empty (a partial-aggregate max)."""
    return log.agg(F.coalesce(F.max("log_id"), F.lit(0).cast("bigint")).alias("high_water_mark"))


def rating_history(accepted: DataFrame) -> DataFrame:
    """Accepted RATING events: the history previous ratings are found in."""
    return (accepted.filter(F.col("action_type") == "RATING")
            .select("log_id", "user_id", "movie_id", "rating_value", "logged_at"))


def previous_rating(history: DataFrame) -> DataFrame:
    """For each RATING event, the same pair's latest earlier rating (a backward as-of lookup).

    Candidates for event e have ``logged_at < e.logged_at`` AND ``log_id < e.log_id`` (both strict);
    the previous one is the candidate with the latest time, then the largest id.

    No pairwise join is needed for the common case. Two strict prefix maxima of
    ``(time, id, rating)`` are taken within the pair: A over strictly earlier times, B over strictly
    smaller ids. If A's id is smaller than e's, A is the answer (it is the best of a superset);
    likewise B when B's time is earlier than e's; if either is empty there is no candidate. Only
    events crossed on both sides (an out-of-order arrival next to another one) are resolved by an
    equi-join on the pair, and only for those events.
    """
    h = (history.select("log_id", "user_id", "movie_id", "rating_value", "logged_at")
         .withColumn("_t", ntz_micros("logged_at")))
    key = ["user_id", "movie_id"]
    cand = F.struct(F.col("_t").alias("t"), F.col("log_id").alias("id"), F.col("rating_value").alias("r"))
    a = strict_prefix_max(h, key, "_t", cand, F.floor(F.col("_t") / _DAY_US), "_a")
    ab = strict_prefix_max(a, key, "log_id", cand, F.floor(F.col("log_id") / _ID_CHUNK), "_b")
    resolved = (ab.withColumn(
        "_prev",
        F.when(F.col("_a").isNull() | F.col("_b").isNull(), F.lit(None))
        .when(F.col("_a.id") < F.col("log_id"), F.col("_a"))
        .when(F.col("_b.t") < F.col("_t"), F.col("_b")))
        .withColumn("_crossed", F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("_prev").isNull()))
    crossed = resolved.filter("_crossed").select("log_id", "user_id", "movie_id", "_t")
    cands = h.select("user_id", "movie_id", F.col("_t").alias("_ct"), F.col("log_id").alias("_cid"),
                     F.col("rating_value").alias("_cr"))
    found = (crossed.join(cands, key)
             .filter((F.col("_ct") < F.col("_t")) & (F.col("_cid") < F.col("log_id")))
             .groupBy("log_id")
             .agg(F.max(F.struct(F.col("_ct").alias("t"), F.col("_cid").alias("id"),
                                 F.col("_cr").alias("r"))).alias("_late")))
    out = resolved.join(found, "log_id", "left").withColumn("_p", F.coalesce("_prev", "_late"))
    return out.select("log_id", "user_id", "movie_id", "rating_value",
                      F.col("_p.id").alias("prev_log_id"), F.col("_p.r").alias("prev_rating"))


def event_scores(accepted: DataFrame, previous: DataFrame) -> DataFrame:
    """One row per (event, genre token): LIKE 5, CLICK 1, RATING 3 * (value - previous or 0).

    ``previous`` holds ``log_id, prev_rating`` for the RATING events. Every token gets the event's
    whole score; tokens are kept exactly as written, with their 0-based position.
    """
    prev = previous.select("log_id", "prev_rating")
    e = accepted.join(prev, "log_id", "left")
    action = F.col("action_type")
    score = (F.when(action == "LIKE", F.lit(LIKE_SCORE))
             .when(action == "RATING",
                   F.lit(RATING_FACTOR) * (F.col("rating_value") - F.coalesce("prev_rating", F.lit(0.0))))
             .otherwise(F.lit(CLICK_SCORE)))
    return e.select("log_id", "user_id", "action_type", score.alias("score"),
                    F.posexplode(genre_tokens("genres")).alias("pos", "genre_name")).select(
        "log_id", F.col("pos").cast("int").alias("pos"), "user_id", "genre_name", "action_type", "score")


def scored_events(accepted: DataFrame) -> DataFrame:
    """:func:`event_scores` with previous ratings found over the same accepted events."""
    return event_scores(accepted, previous_rating(rating_history(accepted)))


def genre_weights(scores: DataFrame) -> DataFrame:
    """Sum of scores per (user_id, genre_name). Partial sums are taken before the shuffle, so a hot
    user or genre costs one row per task, not one row per event."""
    return (scores.groupBy("user_id", "genre_name")
            .agg(F.sum("score").cast("double").alias("weight")))


def accumulate_weights(stored: DataFrame, batch: DataFrame, stamp: _dt.datetime) -> DataFrame:
    """Add a batch's per-(user, genre) sums to stored weights.

    ``stored`` has ``user_id, genre_name, weight, updated_at``; ``batch`` has
    ``user_id, genre_name, weight``. Every pair on either side is kept; a missing side counts 0.
    Pairs with any batch row get ``stamp`` (even when their sum is 0); others keep their stamp.
    No decay or floor. A union and one aggregation, so there is a single shuffle on the key.
    """
    ts = F.lit(stamp).cast("timestamp_ntz")
    s = stored.select("user_id", "genre_name", F.col("weight").cast("double").alias("weight"),
                      F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
                      F.lit(False).alias("_touched"))
    b = batch.select("user_id", "genre_name", F.col("weight").cast("double").alias("weight"),
                     F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(True).alias("_touched"))
    return (s.unionByName(b).groupBy("user_id", "genre_name")
            .agg(F.sum("weight").alias("weight"), F.max("updated_at").alias("_old"),
                 F.max("_touched").alias("_touched"))
            .select("user_id", "genre_name", "weight",
                    F.when(F.col("_touched"), ts).otherwise(F.col("_old")).alias("updated_at")))


def top_genres(weights: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` strongest genres by weight, ties by genre name in code-point order."""
    from cinesift.operators.windows import top_k_per_group
    return top_k_per_group(weights, ["user_id"], [F.col("weight").desc(), F.col("genre_name").asc()], k).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "genre_name", "weight")
