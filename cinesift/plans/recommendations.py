"""Serving jobs over published recommendation batches: publishing, the latest list per user, the
popularity fallback, movie cards, nested export and genre re-ranking.

Each job is a function ``(spark, root)``; the ``*_SQL`` constants state the same results in SQL
over the tables registered under their names (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import events as ev
from cinesift.operators import recommendations as rc
from cinesift.plans.preferences import VALIDATED_EVENTS_CTE, accepted
from cinesift.session import new_work_path
from cinesift.sources import read_snapshot, read_table, write_snapshot

# --- SQL statements of the same results -------------------------------------------------------

SERVED_CTE = """
recs AS (
  SELECT DISTINCT user_id, rank, movie_id, score, batch_run_at FROM rec_batches
),
published AS (
  SELECT r.* FROM recs r
  WHERE r.batch_run_at = (SELECT max(batch_run_at) FROM recs x WHERE x.user_id = r.user_id)
),
latest AS (
  SELECT p.user_id, p.rank, p.movie_id, m.title, m.title_ko, m.genres, m.poster_path, m.vote_average, p.score,
         p.batch_run_at
  FROM published p JOIN movies m ON m.movie_id = p.movie_id
),
fallback AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, click_count DESC NULLS LAST, movie_id)
              AS INTEGER) AS rank,
         movie_id, title, title_ko, genres, poster_path, vote_average, avg_rating AS score
  FROM movies
  ORDER BY avg_rating DESC NULLS LAST, click_count DESC NULLS LAST, movie_id
  LIMIT 20
),
served AS (
  SELECT l.user_id, l.rank, l.movie_id, l.title, l.title_ko, l.genres, l.poster_path, l.vote_average, l.score,
         false AS is_fallback
  FROM latest l WHERE l.user_id IN (SELECT user_id FROM app_users)
  UNION ALL
  SELECT u.user_id, f.rank, f.movie_id, f.title, f.title_ko, f.genres, f.poster_path, f.vote_average, f.score,
         true AS is_fallback
  FROM app_users u, fallback f
  WHERE u.user_id NOT IN (SELECT user_id FROM latest)
)
"""

PUBLISH_RECOMMENDATIONS_SQL = "WITH " + SERVED_CTE + "SELECT * FROM published"

LATEST_RECOMMENDATIONS_SQL = "WITH " + SERVED_CTE + "SELECT * FROM latest"

POPULAR_FALLBACK_SQL = "WITH " + SERVED_CTE + "SELECT * FROM fallback"

SERVE_RECOMMENDATIONS_SQL = "WITH " + SERVED_CTE + "SELECT * FROM served"

MOVIE_CARDS_SQL = "WITH " + SERVED_CTE + """
SELECT user_id, rank, movie_id,
       CASE WHEN title_ko IS NULL OR title_ko = '' THEN title ELSE title_ko END AS display_title,
       string_split(genres, '|')[1:2] AS genre_badges,
       CASE WHEN vote_average > 0 THEN printf('%.1f', vote_average) END AS vote_text,
       CASE WHEN score > 0 THEN printf('%.2f', score) END AS score_text,
       coalesce(poster_path <> '', false) AS has_poster
FROM served"""

RECOMMENDATION_LISTS_SQL = "WITH " + SERVED_CTE + """
SELECT user_id, bool_or(is_fallback) AS is_fallback,
       list({'rank': rank, 'movie_id': movie_id, 'title': title, 'title_ko': title_ko, 'genres': genres,
             'poster_path': poster_path, 'vote_average': vote_average, 'score': score} ORDER BY rank) AS items
FROM served GROUP BY user_id"""

RERANK_BY_GENRE_SQL = "WITH " + VALIDATED_EVENTS_CTE + "," + SERVED_CTE + """,
toks AS (
  SELECT l.user_id, l.rank, unnest(string_split(m.genres, '|')) AS genre_name
  FROM latest l JOIN movies m ON m.movie_id = l.movie_id
),
aff AS (
  SELECT t.user_id, t.rank, avg(coalesce(w.weight, 0.0)) AS affinity
  FROM toks t LEFT JOIN weights w ON w.user_id = t.user_id AND w.genre_name = t.genre_name
  GROUP BY t.user_id, t.rank
),
d AS (SELECT user_id, max(abs(weight)) AS d FROM weights GROUP BY user_id),
scored AS (
  SELECT l.user_id, l.rank AS old_rank, l.movie_id, l.score,
         l.score + CASE WHEN d.d IS NULL OR d.d = 0 THEN 0.0 ELSE 0.5 * coalesce(a.affinity, 0.0) / d.d END
           AS new_score
  FROM latest l LEFT JOIN aff a ON a.user_id = l.user_id AND a.rank = l.rank LEFT JOIN d ON d.user_id = l.user_id
)
SELECT user_id, old_rank, movie_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY new_score DESC, old_rank) AS INTEGER) AS new_rank,
       score, new_score
FROM scored"""


# --- jobs ---------------------------------------------------------------------------------------

def publish_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every batch published in time order; each user keeps the rows of their newest run. Written as
    a new snapshot of the published table."""
    published = rc.publish_all(read_table(spark, root, "rec_batches"))
    path = write_snapshot(published, new_work_path(spark, "recommendations"))
    return read_snapshot(spark, path)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return rc.with_details(rc.publish_all(read_table(spark, root, "rec_batches")),
                           read_table(spark, root, "movies"))


def latest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each user's newest published list with movie details, in rank order."""
    return _latest(spark, root)


def popular_fallback(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """The popularity list shaped as recommendations, served to users without a list."""
    return rc.popular_fallback(read_table(spark, root, "movies"), limit)


def _served(spark: SparkSession, root: str) -> DataFrame:
    return rc.serve(read_table(spark, root, "app_users"), _latest(spark, root), read_table(spark, root, "movies"))


def serve_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every user's list: the latest published one, or the popularity fallback."""
    return _served(spark, root)


def movie_cards(spark: SparkSession, root: str) -> DataFrame:
    """Display fields of every served recommendation row."""
    return rc.movie_cards(_served(spark, root))


def recommendation_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every user's served list as one nested row, the shape the recommendation endpoint answers."""
    return rc.recommendation_lists(_served(spark, root))


def rerank_by_genre(spark: SparkSession, root: str, alpha: float = 0.5) -> DataFrame:
    """Each user's latest list re-ranked with a bonus for the user's preferred genres."""
    weights = ev.genre_weights(ev.scored_events(accepted(spark, root)))
    return rc.rerank_by_genre(_latest(spark, root), read_table(spark, root, "movies"), weights, alpha)
