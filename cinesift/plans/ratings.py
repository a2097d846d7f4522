"""Rating and popularity jobs: upserts from the action log, the training set, mean ratings, click
counts and the popular lists.

Each job is a function ``(spark, root)``; the ``*_SQL`` constants state the same results in SQL
over the tables registered under their names (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import events as ev
from cinesift.operators import ratings as rt
from cinesift.plans.preferences import VALIDATED_EVENTS_CTE, accepted
from cinesift.session import new_work_path
from cinesift.sources import read_snapshot, read_table, write_snapshot

# --- SQL statements of the same results -------------------------------------------------------

UPSERTED_RATINGS_CTE = VALIDATED_EVENTS_CTE + """,
last_write AS (
  SELECT user_id, movie_id, arg_max(rating_value, log_id) AS rating, arg_max(logged_at, log_id) AS rated_at
  FROM history GROUP BY user_id, movie_id
),
kept AS (
  SELECT r.rating_id, r.user_id, r.movie_id,
         CASE WHEN w.user_id IS NULL THEN r.rating ELSE w.rating END AS rating,
         CASE WHEN w.user_id IS NULL THEN r.rated_at ELSE w.rated_at END AS rated_at
  FROM ratings r LEFT JOIN last_write w ON w.user_id = r.user_id AND w.movie_id = r.movie_id
),
added AS (
  SELECT (SELECT coalesce(max(rating_id), 0) FROM ratings)
           + row_number() OVER (ORDER BY w.user_id, w.movie_id) AS rating_id,
         w.user_id, w.movie_id, w.rating, w.rated_at
  FROM last_write w
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = w.user_id AND r.movie_id = w.movie_id)
),
upserted AS (SELECT * FROM kept UNION ALL SELECT * FROM added),
clicks AS (
  SELECT movie_id, count(*) AS clicks FROM accepted WHERE action_type = 'CLICK' GROUP BY movie_id
),
clicked_movies AS (
  SELECT m.movie_id, m.avg_rating, CAST(coalesce(c.clicks, 0) AS BIGINT) AS click_count
  FROM movies m LEFT JOIN clicks c ON c.movie_id = m.movie_id
)
"""

UPSERT_RATINGS_SQL = "WITH " + UPSERTED_RATINGS_CTE + """
SELECT CAST(rating_id AS BIGINT) AS rating_id, user_id, movie_id, rating, rated_at FROM upserted"""

USER_MOVIE_STATE_SQL = "WITH " + UPSERTED_RATINGS_CTE + """
SELECT a.user_id, a.movie_id, u.rating, bool_or(a.action_type = 'LIKE') AS liked
FROM accepted a LEFT JOIN upserted u ON u.user_id = a.user_id AND u.movie_id = a.movie_id
GROUP BY a.user_id, a.movie_id, u.rating"""

TRAINING_RATINGS_SQL = "WITH " + VALIDATED_EVENTS_CTE + """,
cands AS (
  SELECT user_id, movie_id, rated_at AS t, 0 AS src, CAST(NULL AS BIGINT) AS log_id, rating FROM ratings
  UNION ALL
  SELECT user_id, movie_id, logged_at, 1, log_id, rating_value FROM history
)
SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY t DESC NULLS LAST, src DESC, log_id DESC NULLS LAST) AS rn
  FROM cands) x
WHERE rn = 1"""

MOVIE_AVG_RATING_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id"""

REFRESH_AVG_RATING_SQL = """
SELECT m.movie_id, coalesce(a.avg_rating, m.avg_rating) AS avg_rating
FROM movies m LEFT JOIN (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id) a
  ON a.movie_id = m.movie_id"""

AVG_RATING_WITH_EVENTS_SQL = "WITH " + UPSERTED_RATINGS_CTE + """
SELECT m.movie_id, coalesce(a.avg_rating, m.avg_rating) AS avg_rating
FROM movies m LEFT JOIN (SELECT movie_id, avg(rating) AS avg_rating FROM upserted GROUP BY movie_id) a
  ON a.movie_id = m.movie_id"""

REFRESH_CLICK_COUNT_SQL = "WITH " + UPSERTED_RATINGS_CTE + """
SELECT movie_id, click_count FROM clicked_movies"""

POPULAR_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, click_count DESC NULLS LAST, movie_id) AS INTEGER)
         AS rank,
       movie_id, title, title_ko, genres, poster_path, vote_average, avg_rating, click_count
FROM movies
ORDER BY avg_rating DESC NULLS LAST, click_count DESC NULLS LAST, movie_id
LIMIT 10"""

POPULAR_AFTER_CLICKS_SQL = "WITH " + UPSERTED_RATINGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, click_count DESC NULLS LAST, movie_id) AS INTEGER)
         AS rank,
       movie_id, avg_rating, click_count
FROM clicked_movies
ORDER BY avg_rating DESC NULLS LAST, click_count DESC NULLS LAST, movie_id
LIMIT 10"""


# --- jobs ---------------------------------------------------------------------------------------

def _upserted(spark: SparkSession, root: str) -> DataFrame:
    changes = ev.rating_history(accepted(spark, root))
    return rt.upsert_ratings(read_table(spark, root, "ratings"), changes)


def upsert_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratings after applying accepted RATING events (last write per pair wins), written as a
    new ratings table."""
    path = write_snapshot(_upserted(spark, root), new_work_path(spark, "ratings"))
    return read_snapshot(spark, path)


def user_movie_state(spark: SparkSession, root: str) -> DataFrame:
    """Per user and movie acted on: current rating after the upsert, and whether it was liked."""
    return rt.user_movie_state(accepted(spark, root), _upserted(spark, root))


def training_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The model's training set: the newest rating per pair over stored ratings and rating events."""
    return rt.training_ratings(read_table(spark, root, "ratings"), ev.rating_history(accepted(spark, root)))


def movie_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and count of every rated movie."""
    return rt.movie_avg_rating(read_table(spark, root, "ratings"))


def _write_movies(spark: SparkSession, movies: DataFrame) -> DataFrame:
    path = write_snapshot(movies, new_work_path(spark, "movies"))
    return read_snapshot(spark, path)


def refresh_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    """Movies' mean ratings recomputed from stored ratings, written as a new movies table."""
    movies = rt.refresh_avg_rating(read_table(spark, root, "movies"), read_table(spark, root, "ratings"))
    return _write_movies(spark, movies).select("movie_id", "avg_rating")


def avg_rating_with_events(spark: SparkSession, root: str) -> DataFrame:
    """Mean ratings after accepted rating events have been applied to stored ratings."""
    movies = rt.refresh_avg_rating(read_table(spark, root, "movies"), _upserted(spark, root))
    return movies.select("movie_id", "avg_rating")


def refresh_click_count(spark: SparkSession, root: str) -> DataFrame:
    """Click counts from accepted CLICK events, written as a new movies table."""
    movies = rt.refresh_click_count(read_table(spark, root, "movies"), accepted(spark, root))
    return _write_movies(spark, movies).select("movie_id", "click_count")


def popular_movies(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The most popular movies by stored mean rating, then click count."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must lie in 1..50")
    return rt.popular(read_table(spark, root, "movies"), limit).select(
        "rank", "movie_id", "title", "title_ko", "genres", "poster_path", "vote_average", "avg_rating",
        "click_count")


def popular_after_clicks(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The popular list after click counts are refreshed from the log."""
    movies = rt.refresh_click_count(read_table(spark, root, "movies"), accepted(spark, root))
    return rt.popular(movies, limit).select("rank", "movie_id", "avg_rating", F.col("click_count").cast("bigint"))
