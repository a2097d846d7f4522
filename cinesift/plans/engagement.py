"""Jobs that measure how users respond to search results and recommendations, and what they like together.

Each job is a function ``(spark, root)``; the ``*_SQL`` constants state the same results in SQL over the
tables registered under their names (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import engagement as en
from cinesift.operators import events as ev
from cinesift.plans.preferences import VALIDATED_EVENTS_CTE, accepted, high_water_mark_value
from cinesift.plans.search import SEARCH_CTE, search_answers
from cinesift.session import new_work_path
from cinesift.sources import read_snapshot, read_table, write_snapshot

ALSO_LIKED_SQL = f"""
WITH {VALIDATED_EVENTS_CTE},
likes AS (SELECT DISTINCT user_id, movie_id FROM accepted WHERE action_type = 'LIKE'),
n AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY 1),
pairs AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2
),
scored AS (
  SELECT p.*, p.shared / sqrt(x.n * y.n) AS score
  FROM pairs p JOIN n x ON x.movie_id = p.movie_id JOIN n y ON y.movie_id = p.other_movie_id
)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_movie_id, shared, score
FROM scored
WINDOW w AS (PARTITION BY movie_id ORDER BY round(score, 9) DESC, other_movie_id)
QUALIFY row_number() OVER w <= 10"""

SEARCH_CLICK_THROUGH_SQL = f"""
WITH {SEARCH_CTE}, {VALIDATED_EVENTS_CTE},
shown AS (
  SELECT c.mode, d.rank, d.query_id, d.movie_id, s.user_id, r.requested_at
  FROM detailed d JOIN checked c ON c.query_id = d.query_id JOIN search_requests r ON r.query_id = d.query_id
  JOIN search_sessions s ON s.query_id = d.query_id WHERE s.user_id IS NOT NULL
),
hit AS (
  SELECT e.log_id, s.query_id, s.movie_id
  FROM accepted e JOIN shown s ON s.user_id = e.user_id AND s.movie_id = e.movie_id
    AND s.requested_at < e.logged_at AND e.logged_at <= s.requested_at + INTERVAL 60 MINUTE
  WHERE e.action_type = 'CLICK'
  QUALIFY row_number() OVER (PARTITION BY e.log_id ORDER BY s.requested_at DESC, s.query_id DESC) = 1
),
per AS (SELECT query_id, movie_id, count(*) AS clicks FROM hit GROUP BY 1, 2)
SELECT mode, rank, count(*) AS shown, count(p.clicks) AS clicked, CAST(coalesce(sum(p.clicks), 0) AS BIGINT) AS clicks,
       count(p.clicks) / count(*) AS click_rate
FROM shown s LEFT JOIN per p ON p.query_id = s.query_id AND p.movie_id = s.movie_id
GROUP BY mode, rank"""

RECOMMENDATION_ENGAGEMENT_SQL = f"""
WITH {VALIDATED_EVENTS_CTE},
runs AS (SELECT DISTINCT user_id, batch_run_at FROM rec_batches),
periods AS (SELECT *, lead(batch_run_at) OVER (PARTITION BY user_id ORDER BY batch_run_at) AS until FROM runs),
entries AS (
  SELECT DISTINCT b.user_id, b.batch_run_at, b.rank, b.movie_id, p.until
  FROM rec_batches b JOIN periods p ON p.user_id = b.user_id AND p.batch_run_at = b.batch_run_at
  WHERE b.user_id IN (SELECT user_id FROM app_users) AND b.movie_id IN (SELECT movie_id FROM movies)
),
answers AS (
  SELECT e.user_id, e.batch_run_at, e.rank, e.movie_id,
         coalesce(bool_or(a.action_type = 'CLICK'), false) AS c, coalesce(bool_or(a.action_type = 'LIKE'), false) AS l,
         coalesce(bool_or(a.action_type = 'RATING'), false) AS r, count(a.log_id) > 0 AS any_response,
         sum(a.rating_value) FILTER (a.action_type = 'RATING') AS total, count(*) FILTER (a.action_type = 'RATING') AS n
  FROM entries e LEFT JOIN accepted a ON a.user_id = e.user_id AND a.movie_id = e.movie_id
    AND a.logged_at >= e.batch_run_at AND (e.until IS NULL OR a.logged_at < e.until)
  GROUP BY ALL
)
SELECT batch_run_at, rank, count(*) AS shown, count(*) FILTER (c) AS clicked, count(*) FILTER (l) AS liked,
       count(*) FILTER (r) AS rated, count(*) FILTER (any_response) AS responded,
       count(*) FILTER (any_response) / count(*) AS response_rate, sum(total) / nullif(sum(n), 0) AS mean_rating
FROM answers GROUP BY batch_run_at, rank"""

PROFILE_DRIFT_SQL = f"""
WITH {VALIDATED_EVENTS_CTE},
first_half AS (
  SELECT user_id, genre_name, sum(score) AS weight FROM scores
  WHERE log_id <= (SELECT floor(max(log_id) / 2) FROM action_log) GROUP BY 1, 2
),
ranked AS (
  SELECT w.user_id, w.genre_name, b.weight IS NOT NULL AS known,
    row_number() OVER (PARTITION BY w.user_id ORDER BY round(w.weight, 6) DESC, w.genre_name COLLATE "C") AS now,
    row_number() OVER (PARTITION BY w.user_id ORDER BY round(coalesce(b.weight, 0), 6) DESC, w.genre_name COLLATE "C") AS earlier
  FROM weights w LEFT JOIN first_half b ON b.user_id = w.user_id AND b.genre_name = w.genre_name
),
moved AS (
  SELECT user_id, count(*) AS n, bool_or(known) AS known, min_by(genre_name, earlier) AS top_before,
         min_by(genre_name, now) AS top_after, CAST(sum(abs(now - earlier)) AS BIGINT) AS shift
  FROM ranked GROUP BY user_id
)
SELECT user_id, CAST(n AS INTEGER) AS n_genres, CASE WHEN known THEN top_before END AS top_before, top_after,
       CASE WHEN known THEN shift END AS rank_shift,
       CASE WHEN known THEN CASE WHEN n = 1 THEN 0.0 ELSE shift / (n * n // 2) END END AS drift
FROM moved"""


def also_liked_movies(spark: SparkSession, root: str) -> DataFrame:
    """For every liked movie, the ten movies that the same users like most often."""
    return en.also_liked(accepted(spark, root))


def search_click_through(spark: SparkSession, root: str) -> DataFrame:
    """How often each rank of the search results was clicked within the hour, by search mode."""
    sessions = read_table(spark, root, "search_sessions").where("user_id is not null").select("query_id", "user_id")
    asked = read_table(spark, root, "search_requests").select("query_id", "requested_at")
    results = search_answers(spark, root).join(sessions, "query_id").join(asked, "query_id")
    results = read_snapshot(spark, write_snapshot(results, new_work_path(spark, "shown_results")))
    return en.click_through(results, en.clicks_on_results(results, accepted(spark, root)))


def recommendation_engagement(spark: SparkSession, root: str) -> DataFrame:
    """How many recommended movies users clicked, liked or rated while their list was on show."""
    batches = read_table(spark, root, "rec_batches")
    entries = (batches.select("user_id", "batch_run_at", "rank", "movie_id").distinct()
               .join(read_table(spark, root, "app_users"), "user_id", "left_semi")
               .join(read_table(spark, root, "movies"), "movie_id", "left_semi"))
    return en.recommendation_engagement(entries, en.batch_on_show(accepted(spark, root), batches))


def user_genre_profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """How much each user's genre ranking changed from the first half of the action log to all of it."""
    scores = ev.scored_events(accepted(spark, root))
    half = high_water_mark_value(read_table(spark, root, "action_log")) // 2
    return en.profile_drift(ev.genre_weights(scores.where(F.col("log_id") <= half)), ev.genre_weights(scores))
