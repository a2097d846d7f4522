"""Published recommendation lists: publishing batches, serving with a popularity fallback,
display shaping, nested export and genre re-ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.columns import genre_tokens
from cinesift.operators.ratings import popular

REC_COLUMNS = ["user_id", "rank", "movie_id", "score", "batch_run_at"]
CARD_FIELDS = ["title", "title_ko", "genres", "poster_path", "vote_average"]


def _distinct_rows(recs: DataFrame) -> DataFrame:
    """A redelivered row (same user, movie, score, rank and run) counts once; rec_id is ignored."""
    return recs.select(*REC_COLUMNS).dropDuplicates(["user_id", "movie_id", "score", "rank", "batch_run_at"])


def publish_all(recs: DataFrame) -> DataFrame:
    """State after publishing every batch in time order: each user's rows of their own newest run.

    Publishing a batch replaces only the rows of the users it covers, so the end state is the
    per-user latest run; users never covered again keep their older list.
    """
    rows = _distinct_rows(recs)
    latest = rows.groupBy("user_id").agg(F.max("batch_run_at").alias("_latest"))
    return (rows.join(latest, "user_id")
            .filter(F.col("batch_run_at") == F.col("_latest")).select(*REC_COLUMNS))


def publish_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert one batch, then drop strictly older rows of the users in it. An empty batch changes
    nothing; replaying a batch changes nothing."""
    covered = batch.groupBy("user_id").agg(F.max("batch_run_at").alias("_run"))
    kept = (current.select(*REC_COLUMNS).join(covered, "user_id", "left")
            .filter(F.col("_run").isNull() | (F.col("batch_run_at") >= F.col("_run")))
            .select(*REC_COLUMNS))
    return _distinct_rows(kept.unionByName(batch.select(*REC_COLUMNS)))


def with_details(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Join card fields of the movies; rows of missing movies drop out (inner join)."""
    m = movies.select("movie_id", *CARD_FIELDS)
    return lists.join(m, "movie_id").select("user_id", "rank", "movie_id", *CARD_FIELDS, "score",
                                             "batch_run_at")


def popular_fallback(movies: DataFrame, limit: int = 20) -> DataFrame:
    """The popularity list shaped as recommendations: rank 1.. and score = avg_rating."""
    top = popular(movies, limit)
    return top.select("rank", "movie_id", *CARD_FIELDS, F.col("avg_rating").alias("score"))


def serve(users: DataFrame, latest: DataFrame, movies: DataFrame, limit: int = 20) -> DataFrame:
    """One list per user: their latest published list with details, or the popularity fallback.

    A user whose latest rows all name missing movies falls back too. Fallback rows are produced by
    an equi-join on rank between ``(user, 1..limit)`` and the fallback list (at most ``limit`` rows),
    so the output grows linearly with the users and no cross product is planned.
    """
    warm = latest.join(users.select("user_id"), "user_id", "left_semi").select(
        "user_id", "rank", "movie_id", *CARD_FIELDS, "score", F.lit(False).alias("is_fallback"))
    cold = users.select("user_id").join(warm.select("user_id").distinct(), "user_id", "left_anti")
    slots = cold.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(limit))).alias("rank"))
    fb = popular_fallback(movies, limit)
    cold_rows = slots.join(fb, "rank").select("user_id", "rank", "movie_id", *CARD_FIELDS, "score",
                                              F.lit(True).alias("is_fallback"))
    return warm.unionByName(cold_rows)


def movie_cards(served: DataFrame) -> DataFrame:
    """Display fields of a movie card for each served row."""
    title = F.when(F.col("title_ko").isNull() | (F.col("title_ko") == ""), F.col("title")).otherwise(
        F.col("title_ko"))
    vote = F.when(F.col("vote_average") > 0, F.format_number(F.col("vote_average"), 1))
    score = F.when(F.col("score") > 0, F.format_number(F.col("score"), 2))
    return served.select(
        "user_id", "rank", "movie_id", title.alias("display_title"),
        F.slice(genre_tokens("genres"), 1, 2).alias("genre_badges"),
        F.regexp_replace(vote, ",", "").alias("vote_text"),
        F.regexp_replace(score, ",", "").alias("score_text"),
        (F.col("poster_path").isNotNull() & (F.col("poster_path") != "")).alias("has_poster"))


def recommendation_lists(served: DataFrame) -> DataFrame:
    """One nested list per user: items ordered by rank. Lists hold at most the served list length."""
    item = F.struct(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "title_ko", "genres",
                    "poster_path", "vote_average", "score")
    return (served.groupBy("user_id")
            .agg(F.max("is_fallback").alias("is_fallback"), F.array_sort(F.collect_list(item)).alias("items"))
            .select("user_id", "is_fallback", "items"))


def rerank_by_genre(latest: DataFrame, movies: DataFrame, weights: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Re-rank each user's latest list with a bonus for the genres the user prefers.

    affinity = mean over the movie's genre tokens of the user's weight (0 when missing);
    D = the user's largest absolute weight; new_score = score + alpha * affinity / D (bonus 0 when D
    is 0 or the user has no weights); new_rank by new_score desc, ties by old rank.
    """
    rows = latest.select("user_id", F.col("rank").alias("old_rank"), "movie_id", "score")
    toks = (rows.join(movies.select("movie_id", "genres"), "movie_id")
            .select("user_id", "old_rank", F.posexplode(genre_tokens("genres")).alias("_pos", "genre_name")))
    w = weights.select("user_id", "genre_name", "weight")
    aff = (toks.join(w, ["user_id", "genre_name"], "left")
           .groupBy("user_id", "old_rank")
           .agg(F.avg(F.coalesce("weight", F.lit(0.0))).alias("affinity")))
    d = weights.groupBy("user_id").agg(F.max(F.abs("weight")).alias("_d"))
    bonus = F.when(F.col("_d").isNull() | (F.col("_d") == 0), F.lit(0.0)).otherwise(
        F.lit(alpha) * F.coalesce("affinity", F.lit(0.0)) / F.col("_d"))
    scored = (rows.join(aff, ["user_id", "old_rank"], "left").join(d, "user_id", "left")
              .withColumn("new_score", F.col("score") + bonus))
    wr = Window.partitionBy("user_id").orderBy(F.col("new_score").desc(), F.col("old_rank").asc())
    return scored.select("user_id", F.col("old_rank").cast("int").alias("old_rank"), "movie_id",
                         F.row_number().over(wr).cast("int").alias("new_rank"), "score", "new_score")
