"""Preference jobs over the action log: validation, log scans, previous ratings, genre weights.

Each job is a function ``(spark, root)`` that reads the tables under ``root`` and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over tables registered under
their names (DuckDB dialect); the test suite compares each job with its statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import events as ev
from cinesift.session import new_work_path
from cinesift.sources import read_snapshot, read_table, write_snapshot

# --- SQL statements of the same results -------------------------------------------------------

VALIDATED_EVENTS_CTE = """
distinct_log AS (
  SELECT DISTINCT ON (log_id) log_id, user_id, movie_id, action_type, rating_value, genres, logged_at
  FROM action_log
),
validated AS (
  SELECT e.*,
    CASE
      WHEN e.action_type IS NULL OR e.action_type NOT IN ('CLICK', 'LIKE', 'RATING') THEN 'bad_action'
      WHEN NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.user_id) THEN 'unknown_user'
      WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = e.movie_id) THEN 'unknown_movie'
      WHEN e.genres IS NULL THEN 'null_genres'
      WHEN len(list_filter(string_split(e.genres, '|'), lambda g: length(g) > 50)) > 0 THEN 'long_genre'
      WHEN e.rating_value IS NOT NULL AND NOT (e.rating_value BETWEEN 0.5 AND 5.0) THEN 'bad_rating'
      WHEN e.action_type = 'RATING' AND e.rating_value IS NULL THEN 'missing_rating'
    END AS reject_reason
  FROM distinct_log e
),
accepted AS (
  SELECT log_id, user_id, movie_id, action_type, rating_value, genres, logged_at
  FROM validated WHERE reject_reason IS NULL
),
history AS (
  SELECT log_id, user_id, movie_id, rating_value, logged_at FROM accepted WHERE action_type = 'RATING'
),
prev AS (
  SELECT h.log_id, h.user_id, h.movie_id, h.rating_value, c.log_id AS prev_log_id, c.rating_value AS prev_rating
  FROM history h
  LEFT JOIN history c
    ON c.user_id = h.user_id AND c.movie_id = h.movie_id AND c.logged_at < h.logged_at AND c.log_id < h.log_id
  QUALIFY row_number() OVER (PARTITION BY h.log_id ORDER BY c.logged_at DESC NULLS LAST, c.log_id DESC NULLS LAST) = 1
),
scores AS (
  SELECT a.log_id, CAST(g.pos - 1 AS INTEGER) AS pos, a.user_id, g.genre_name, a.action_type,
    CASE a.action_type WHEN 'LIKE' THEN 5.0::DOUBLE
                       WHEN 'RATING' THEN 3.0 * (a.rating_value - coalesce(p.prev_rating, 0.0))
                       ELSE 1.0::DOUBLE END AS score
  FROM accepted a
  LEFT JOIN prev p ON p.log_id = a.log_id
  CROSS JOIN LATERAL (SELECT unnest(string_split(a.genres, '|')) AS genre_name,
                             generate_subscripts(string_split(a.genres, '|'), 1) AS pos) g
),
weights AS (
  SELECT user_id, genre_name, CAST(sum(score) AS DOUBLE) AS weight FROM scores GROUP BY user_id, genre_name
)
"""

VALIDATE_EVENTS_SQL = "WITH " + VALIDATED_EVENTS_CTE + """
SELECT log_id, reject_reason IS NULL AS accepted, reject_reason FROM validated"""

SCAN_LOG_RANGE_SQL = """
WITH m AS (SELECT coalesce(max(log_id), 0) AS hwm FROM action_log)
SELECT DISTINCT ON (log_id) log_id, user_id, movie_id, action_type, rating_value, genres, logged_at
FROM action_log, m
WHERE log_id > floor(m.hwm / 4) AND log_id <= floor(m.hwm / 2)"""

LOG_HIGH_WATER_MARK_SQL = "SELECT CAST(coalesce(max(log_id), 0) AS BIGINT) AS high_water_mark FROM action_log"

RATING_HISTORY_SQL = "WITH " + VALIDATED_EVENTS_CTE + "SELECT * FROM history"

PREVIOUS_RATING_SQL = "WITH " + VALIDATED_EVENTS_CTE + "SELECT * FROM prev"

EVENT_SCORES_SQL = "WITH " + VALIDATED_EVENTS_CTE + "SELECT * FROM scores"

GENRE_WEIGHTS_SQL = "WITH " + VALIDATED_EVENTS_CTE + "SELECT * FROM weights"

USER_TOP_GENRES_SQL = "WITH " + VALIDATED_EVENTS_CTE + """
SELECT user_id, CAST(rn AS INTEGER) AS rank, genre_name, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, genre_name COLLATE "C" ASC) AS rn
  FROM weights) t
WHERE rn <= 3"""

ACCUMULATE_GENRE_WEIGHTS_SQL = "WITH " + VALIDATED_EVENTS_CTE + """,
cut AS (SELECT floor(max(log_id) / 2) AS l FROM action_log),
stored AS (
  SELECT s.user_id, s.genre_name, sum(s.score) AS weight FROM scores s, cut WHERE s.log_id <= cut.l
  GROUP BY 1, 2),
batch AS (
  SELECT s.user_id, s.genre_name, sum(s.score) AS weight FROM scores s, cut WHERE s.log_id > cut.l
  GROUP BY 1, 2)
SELECT coalesce(s.user_id, b.user_id) AS user_id, coalesce(s.genre_name, b.genre_name) AS genre_name,
       CAST(coalesce(s.weight, 0) + coalesce(b.weight, 0) AS DOUBLE) AS weight,
       CASE WHEN b.user_id IS NOT NULL THEN TIMESTAMP '2026-07-01 00:00:20'
            ELSE TIMESTAMP '2026-07-01 00:00:00' END AS updated_at
FROM stored s FULL OUTER JOIN batch b ON s.user_id = b.user_id AND s.genre_name = b.genre_name"""

# Stamps of the stored weights and of the batch added to them by accumulate_genre_weights.
STORED_STAMP = dt.datetime(2026, 7, 1, 0, 0, 0)
BATCH_STAMP = dt.datetime(2026, 7, 1, 0, 0, 20)


# --- jobs ---------------------------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "action_log"), read_table(spark, root, "app_users"),
            read_table(spark, root, "movies"))


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events of the action log, one per log_id, written once as a table.

    Jobs read the accepted log several times (rating history, prefix scans, scores); writing it
    once to the shared work folder turns each later use into a pruned Parquet scan instead of a
    re-run of deduplication and validation, and cuts the lineage.
    """
    acc = ev.accepted_events(*_inputs(spark, root))
    return read_snapshot(spark, write_snapshot(acc, new_work_path(spark, "accepted_events")))


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject every distinct event of the action log, naming the first failed rule."""
    return ev.validate_events(*_inputs(spark, root)).select("log_id", "accepted", "reject_reason")


def high_water_mark_value(log: DataFrame) -> int:
    """The largest log_id as a Python int (one scalar reaches the driver)."""
    return int(ev.log_high_water_mark(log).first()[0])


def scan_log_range(spark: SparkSession, root: str) -> DataFrame:
    """One poll's rows: ``after < log_id <= upto`` with after = M/4 and upto = M/2 of the largest id M."""
    log = read_table(spark, root, "action_log")
    m = high_water_mark_value(log)
    return ev.scan_log_range(log, m // 4, m // 2)


def log_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The largest log_id of the action log, 0 when empty: the upper bound of the next poll."""
    return ev.log_high_water_mark(read_table(spark, root, "action_log"))


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """All accepted RATING events: the history previous ratings are found in."""
    return ev.rating_history(accepted(spark, root))


def previous_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted RATING event with the same pair's latest earlier rating (strict in time and id)."""
    return ev.previous_rating(ev.rating_history(accepted(spark, root)))


def event_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every accepted event for every genre token it carries."""
    return ev.scored_events(accepted(spark, root))


def genre_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each user's preference weight per genre over all accepted events."""
    return ev.genre_weights(ev.scored_events(accepted(spark, root)))


def user_top_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each user's three strongest genres by weight."""
    return ev.top_genres(genre_weights(spark, root), 3)


def accumulate_genre_weights(spark: SparkSession, root: str) -> DataFrame:
    """Stored weights of the first half of the log plus the deltas of the second half, written as a
    new weights table. Previous ratings of the second half are found over all events."""
    acc = accepted(spark, root)
    m = high_water_mark_value(read_table(spark, root, "action_log"))
    cut = m // 2
    scores = ev.scored_events(acc)
    stored = (ev.genre_weights(scores.filter(F.col("log_id") <= cut))
              .withColumn("updated_at", F.lit(STORED_STAMP).cast("timestamp_ntz")))
    batch = ev.genre_weights(scores.filter(F.col("log_id") > cut))
    merged = ev.accumulate_weights(stored, batch, BATCH_STAMP)
    return read_snapshot(spark, write_snapshot(merged, new_work_path(spark, "genre_weights")))
