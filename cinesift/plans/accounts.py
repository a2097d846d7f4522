"""Account jobs: sign-ups and username edits, applied as if one at a time in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import accounts as ac
from cinesift.session import new_work_path
from cinesift.sources import read_snapshot, read_table, write_snapshot


def register_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide every sign-up request.

    Writes ``decisions``, and ``users`` with the accepted accounts appended, under the folder ``out``
    (by default a fresh one).
    """
    out = out or new_work_path(spark, "register_users")
    users, signups = read_table(spark, root, "app_users"), read_table(spark, root, "signups")
    decisions = read_snapshot(spark, write_snapshot(ac.register_users(users, signups), f"{out}/decisions"))
    new = (decisions.filter("accepted").join(signups, "signup_id")
           .select("user_id", "username", "email", F.col("requested_at").alias("created_at")))
    write_snapshot(users.unionByName(new), f"{out}/users")
    return decisions


def apply_profile_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every account with its final username after all edits.

    Writes ``rejections``, the skipped and rejected edits with their reason, and the new ``users`` under
    the folder ``out`` (by default a fresh one).
    """
    out = out or new_work_path(spark, "apply_profile_edits")
    final, decisions = ac.apply_username_edits(read_table(spark, root, "app_users"), read_table(spark, root, "profile_edits"))
    write_snapshot(decisions.filter(F.col("status") != "accepted"), f"{out}/rejections")
    return read_snapshot(spark, write_snapshot(final, f"{out}/users"))
