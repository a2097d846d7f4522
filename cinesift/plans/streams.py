"""Streaming jobs run to completion over the action log under a root folder.

Each job reads ``<root>/action_log.parquet`` as a stream, processes everything available
(``availableNow``), and returns the table the stream maintains. In production the same
functions in :mod:`cinesift.streaming.action_stream` run with a processing-time trigger
(every 20 seconds by default) over a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.plans.preferences import VALIDATED_EVENTS_CTE
from cinesift.sources import read_table, table_path
from cinesift.session import new_work_path
from cinesift.streaming import action_stream as st

STREAM_RATING_DELTAS_SQL = "WITH " + VALIDATED_EVENTS_CTE + """
SELECT user_id, movie_id, count(*) AS n_ratings,
       arg_max(rating_value, (logged_at, log_id)) AS last_rating,
       sum(rating_value - coalesce(prev_rating, 0.0)) AS net_change
FROM prev JOIN history USING (log_id, user_id, movie_id, rating_value)
GROUP BY user_id, movie_id"""

INGEST_ACTION_STREAM_SQL = "WITH " + VALIDATED_EVENTS_CTE + "SELECT * FROM accepted"


def config(spark: SparkSession, name: str, available_now: bool = True) -> st.StreamConfig:
    """Fresh output and checkpoint folders under the session's shared work folder."""
    base = new_work_path(spark, name)
    return st.StreamConfig(out=f"{base}/out", checkpoint=f"{base}/checkpoint", available_now=available_now)


def _run(spark: SparkSession, root: str, start, name: str, files_per_batch: int | None = None) -> st.StreamConfig:
    cfg = config(spark, name)
    stream = st.read_action_stream(spark, table_path(root, "action_log"), files_per_batch)
    users, movies = read_table(spark, root, "app_users"), read_table(spark, root, "movies")
    st.drain(start(stream, users, movies, cfg))
    return cfg


def stream_genre_weights(spark: SparkSession, root: str) -> DataFrame:
    """Running preference weights per (user, genre) maintained by the action stream."""
    cfg = _run(spark, root, st.stream_genre_weights, "stream_genre_weights")
    return st.weights_table(spark, cfg.out)


def stream_rating_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, movie) rating state kept across micro-batches."""
    cfg = _run(spark, root, st.stream_rating_deltas, "stream_rating_deltas")
    return st.rating_state_table(spark, cfg.out)


def stream_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Movie click counts kept current by the action stream."""
    cfg = _run(spark, root, st.stream_click_counts, "stream_click_counts")
    return st.click_count_table(spark, read_table(spark, root, "movies"), cfg.out)


def ingest_action_stream(spark: SparkSession, root: str) -> DataFrame:
    """The accepted log written by the ingestion stream (rejected events and upserted ratings are
    written beside it)."""
    cfg = config(spark, "ingest_action_stream")
    stream = st.read_action_stream(spark, table_path(root, "action_log"))
    st.drain(st.stream_ingest(stream, read_table(spark, root, "app_users"), read_table(spark, root, "movies"),
                              read_table(spark, root, "ratings"), cfg))
    return st.accepted_log(spark, cfg.out)


def ingested_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The ratings table maintained by an ingestion stream writing under ``out``."""
    return st.ratings_table(spark, out).select("rating_id", "user_id", "movie_id", "rating", "rated_at")
