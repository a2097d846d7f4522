"""Helpers that build small action logs and land them as several files for stream tests."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession

from cinesift.session import new_work_path
from cinesift.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def ev(log_id, user, movie, action, value, genres, second):
    return (log_id, user, movie, action, None if value is None else float(value), genres,
            T0 + dt.timedelta(seconds=second))


# Hand-made events: the tie at second 6 (log 6 and 7) must not see each other; log 9 is a late
# re-rating (earlier time, larger id); log 10 is rejected (lower-case action); log 11 names an
# unknown movie; log 12 is a rating out of range; log 13 carries an empty genre token.
EVENTS = [
    ev(1, 1, 10, "CLICK", None, "Action|Comedy", 1),
    ev(2, 1, 10, "LIKE", None, "Action|Comedy", 2),
    ev(3, 1, 10, "RATING", 4, "Action|Comedy", 3),
    ev(4, 1, 10, "RATING", 2, "Action|Comedy", 4),
    ev(5, 1, 11, "CLICK", None, "", 5),
    ev(6, 2, 12, "RATING", 5, "Drama", 6),
    ev(7, 2, 12, "RATING", 3, "Drama", 6),
    ev(8, 3, 13, "LIKE", None, "Drama|Drama", 7),
    ev(9, 1, 10, "RATING", 1, "Action|Comedy", 2),
    ev(10, 1, 10, "click", None, "Action", 8),
    ev(11, 1, 99, "CLICK", None, "Action", 9),
    ev(12, 2, 12, "RATING", 6, "Drama", 10),
    ev(13, 3, 12, "RATING", 4.5, "Drama||Noir", 11),
]

USERS = [(1, "ann", "ann@example.org", T0), (2, "bob", "bob@example.org", T0), (3, "cy", "cy@example.org", T0)]
MOVIES = [10, 11, 12, 13]


def users_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(USERS, SCHEMAS["app_users"])


def movies_df(spark: SparkSession) -> DataFrame:
    rows = [(m, m * 10, f"movie {m}", None, None, None, 0.0, None, None, "Drama", 0, 0.0, "", None, T0)
            for m in MOVIES]
    return spark.createDataFrame(rows, SCHEMAS["movies"])


def log_df(spark: SparkSession, rows=EVENTS) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS["action_log"])


def land(spark: SparkSession, batches: list[list[tuple]], folder: str | None = None, first: int = 0) -> str:
    """Write each list of rows as its own Parquet file, in order, into a landing folder.

    The stream reads ``<folder>/*/*.parquet``; files are picked up in the order they were written.
    """
    folder = folder or new_work_path(spark, "landing")
    for i, rows in enumerate(batches, start=first):
        log_df(spark, rows).coalesce(1).write.parquet(f"{folder}/b{i:04d}")
        time.sleep(0.05)
    return folder


def landed(folder: str) -> str:
    return f"{folder}/*/*.parquet"
