"""Account changes that must behave as if applied one at a time in time order: sign-ups (unique
username and e-mail) and username edits.

Only requests that share a name, an e-mail or a user can affect each other. Requests are therefore put
into groups by their connected components, and each group is replayed in time order inside one task,
which remembers only the names in use. A group of more than ``REPLAYED`` requests is decided in rounds
instead: each round decides every request that no earlier open one can still affect.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.columns import WHITE_SPACE
from cinesift.operators.components import components
from cinesift.operators.ids import assign_ids, max_id
from cinesift.session import work_root

MAX_USERNAME = 50
MAX_EMAIL = 100
#: Something, one '@', and a domain of two or more parts joined by single dots.
EMAIL_PATTERN = r"^[^@]+@[^@.]+(\.[^@.]+)+$"
#: Most requests that one task replays in a row.
REPLAYED = 20_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _groups(keys: DataFrame, node: str) -> DataFrame:
    """``(node, component)`` of the nodes that share a key with another one; ``keys`` hold (node, key)."""
    first = keys.groupBy("key").agg(F.min(node).alias("b"), F.max(node).alias("_last")).where("b < _last")
    links = keys.join(first, "key").where(F.col(node) != F.col("b")).select(F.col(node).alias("a"), "b")
    return components(links).withColumnRenamed("node", node)


def _with_size(rows: DataFrame) -> DataFrame:
    """Mark the rows of components that are too large for one task as ``_large``."""
    large = rows.groupBy("component").count().where(F.col("count") > REPLAYED).select("component", F.lit(True).alias("_large"))
    return _checkpoint(rows.join(large, "component", "left"))


# --- sign-ups -----------------------------------------------------------------------------------

def signup_format_reason(email: Column, username: Column) -> Column:
    """bad_email / bad_username for malformed requests, else null."""
    bad_email = (email.isNull() | (F.length(email) > MAX_EMAIL) | email.rlike(WHITE_SPACE)
                 | ~email.rlike(EMAIL_PATTERN))
    bad_name = username.isNull() | (username == "") | (F.length(username) > MAX_USERNAME)
    return F.when(bad_email, "bad_email").when(bad_name, "bad_username")


def _replay_signups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    emails, names = set(), set()
    for batch in batches:
        reasons = []
        for email, name in zip(batch["email"], batch["username"]):
            reason = "email_taken" if email in emails else "username_taken" if name in names else None
            if reason is None:
                emails.add(email)
                names.add(name)
            reasons.append(reason)
        yield pd.DataFrame({"signup_id": batch["signup_id"], "reason": pd.Series(reasons, batch.index, "object")})


def _signups_in_rounds(requests: DataFrame) -> DataFrame:
    """``(signup_id, reason)``: a request is accepted once it is the first open or accepted one for both its keys."""
    state = requests.select("signup_id", "email", "username", F.struct("requested_at", "signup_id").alias("ord"),
                            F.lit(None).cast("boolean").alias("accepted"))
    while not state.where("accepted is null").isEmpty():
        live, taken = (F.when(F.expr(c), F.col("ord")) for c in ("coalesce(accepted, true)", "accepted"))
        for key in ("email", "username"):
            first = state.groupBy(key).agg(F.min(live).alias(f"_live_{key}"), F.min(taken).alias(f"_taken_{key}"))
            state = state.join(first, key)
        lost = F.coalesce(F.col("_taken_email") < F.col("ord"), F.lit(False)) | F.coalesce(
            F.col("_taken_username") < F.col("ord"), F.lit(False))
        decided = F.when((F.col("_live_email") == F.col("ord")) & (F.col("_live_username") == F.col("ord")), True).when(lost, False)
        state = _checkpoint(state.select("signup_id", "email", "username", "ord", F.coalesce("accepted", decided).alias("accepted")))
    return state.select("signup_id", F.when(~F.col("accepted"), "username_taken").alias("reason"))


def register_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Decide every sign-up request: ``(signup_id, accepted, reject_reason, user_id)``.

    Requests are taken in (requested_at, signup_id) order. A request is accepted when its e-mail and
    username are well-formed and neither is used by an account or an earlier accepted request.
    Accepted requests get user ids above the current largest, in processing order.
    """
    used = [users.select(name).distinct().withColumn(f"_{name}_used", F.lit(True)) for name in ("email", "username")]
    reason = (F.coalesce(signup_format_reason(F.col("email"), F.col("username")),
                         F.when(F.col("_email_used"), "email_taken").when(F.col("_username_used"), "username_taken")))
    checked = _checkpoint(signups.join(used[0], "email", "left").join(used[1], "username", "left")
                          .select("signup_id", "email", "username", "requested_at", reason.alias("reason")))
    open_ = checked.where("reason is null").drop("reason")
    keys = open_.select("signup_id", F.explode(F.array(
        F.concat(F.lit("email "), "email"), F.concat(F.lit("name "), "username"))).alias("key"))
    grouped = _with_size(open_.join(_groups(keys, "signup_id"), "signup_id"))
    lost = (grouped.where("_large is null").repartition("component").sortWithinPartitions("requested_at", "signup_id")
            .select("signup_id", "email", "username").mapInPandas(_replay_signups, "signup_id bigint, reason string"))
    large = grouped.where("_large")
    if not large.isEmpty():
        lost = lost.union(_signups_in_rounds(large))
    lost = lost.where("reason is not null").withColumnRenamed("reason", "_lost")
    order = F.struct("requested_at", "signup_id").alias("ord")
    decided = _checkpoint(checked.join(lost, "signup_id", "left").select(
        "signup_id", "email", "requested_at", order, F.coalesce("reason", "_lost").alias("reason")))
    # The e-mail is checked before the name, also where an account has the name.
    taken = decided.where("reason is null").select("email", F.col("ord").alias("_taken"))
    decided = decided.join(taken, "email", "left").select(
        "signup_id", "requested_at", F.when((F.col("reason") == "username_taken") & (F.col("_taken") < F.col("ord")), "email_taken")
        .otherwise(F.col("reason")).alias("reject_reason"))
    numbered = assign_ids(decided.where("reject_reason is null").select("signup_id", "requested_at"),
                          [F.col("requested_at"), F.col("signup_id")], max_id(users, "user_id"), "user_id")
    return (decided.join(numbered.select("signup_id", "user_id"), "signup_id", "left")
            .select("signup_id", F.isnull("reject_reason").alias("accepted"), "reject_reason", "user_id"))


# --- username edits -----------------------------------------------------------------------------

def _replay_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows marked ``start`` give the name that a user starts with; they come first."""
    current: dict[int, str] = {}
    holders: Counter[str] = Counter()
    for batch in batches:
        taken = []
        for start, user, name, held in zip(batch["start"], batch["user_id"], batch["username"], batch["held"]):
            refused = False
            if start:
                holders[name] += 1
                current[user] = name
            elif name != current[user]:
                refused = bool(held or holders[name])
                if not refused:
                    holders[current[user]] -= 1
                    holders[name] += 1
                    current[user] = name
            taken.append(refused)
        yield pd.DataFrame({"edit_id": batch["edit_id"], "taken": taken})[~batch["start"]]


def _edits_in_rounds(edits: DataFrame, names: DataFrame) -> DataFrame:
    """``(edit_id, taken)`` from open edits and each user's first name.

    An edit is refused if others have its name and none of them has an open edit before it. It changes
    nothing if its user has the name and no open edit before it that leaves the name. It is done if
    nobody has the name and no open edit before it has its user, its name or aims at the name it frees.
    """
    at = F.struct("edited_at", "edit_id")
    open_, done = edits.select("edit_id", "user_id", "username", "held", at.alias("ord")), None
    while not open_.isEmpty():
        moves = open_.join(names.withColumnRenamed("username", "current"), "user_id")
        of_user = moves.where("username != current").groupBy("user_id").agg(F.min("ord").alias("_of_user"))
        moves = moves.join(of_user, "user_id", "left").withColumn(
            "_stays", F.expr("username = current and (_of_user is null or ord < _of_user)"))
        release = moves.where("username != current").groupBy(F.col("current").alias("username")).agg(F.min("ord").alias("_release"))
        holders = names.groupBy("username").agg(F.count(F.lit(1)).alias("_holders"))
        aimed = moves.where("not _stays").groupBy("username").agg(F.min("ord").alias("_aimed"))
        view = (moves.join(release, "username", "left").join(holders, "username", "left").join(aimed, "username", "left")
                .join(aimed.toDF("current", "_aimed_at_current"), "current", "left"))
        refused = F.expr("username != current and (held or (_holders > 0 and (_release is null or ord < _release)))")
        moved = F.expr("username != current and not held and coalesce(_holders, 0) = 0 and ord = _of_user and ord = _aimed"
                       " and (_aimed_at_current is null or ord < _aimed_at_current)")
        view = _checkpoint(view.select("edit_id", "user_id", "username", "held", "ord", F.when(F.col("_stays"), "stays").when(
            refused, "taken").when(moved, "moved").alias("result")))
        now = view.where("result is not null").select("edit_id", (F.col("result") == "taken").alias("taken"))
        done = now if done is None else done.union(now)
        new = view.where("result = 'moved'").select("user_id", F.col("username").alias("_new"))
        names = _checkpoint(names.join(new, "user_id", "left").select("user_id", F.coalesce("_new", "username").alias("username")))
        open_ = view.where("result is null").drop("result")
    return done


def apply_username_edits(users: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply username edits in (edited_at, edit_id) order; returns ``(users, decisions)``.

    An edit is skipped (``unknown_user`` / ``no_change``) when its user is unknown or its name is
    null or ''. It is rejected when the name is longer than 50 characters (``too_long``) or is the
    current username of another user at that moment (``name_taken``), unless it is the user's own
    current name too. Otherwise the user takes the name. Several accounts may start with one name; it
    is free once none has it. ``decisions`` holds ``(edit_id, user_id, username, status, reason)``.

    A name that a user without edits has stays taken for good, so it connects nobody.
    """
    empty = F.col("username").isNull() | (F.col("username") == "")
    long = F.length("username") > MAX_USERNAME
    known = users.select("user_id", F.lit(True).alias("_known"))
    checked = _checkpoint(edits.join(known, "user_id", "left").select(
        "edit_id", "user_id", "username", "edited_at",
        F.when(F.col("_known").isNull(), "unknown_user").when(empty, "no_change").when(long, "too_long").alias("reason")))
    open_ = checked.where("reason is null").drop("reason")
    editors = open_.select("user_id").distinct()
    starts = users.join(editors, "user_id", "left_semi").select("user_id", "username")
    held = (users.join(editors, "user_id", "left_anti").join(open_.select("username").distinct(), "username", "left_semi")
            .select("username", F.lit(True).alias("held")).distinct())
    open_ = open_.join(held, "username", "left").withColumn("held", F.coalesce("held", F.lit(False)))
    keys = (open_.where("not held").select("user_id", F.col("username").alias("key"))
            .union(starts.select("user_id", F.col("username").alias("key")).join(held.toDF("key", "held"), "key", "left_anti")
                   .select("user_id", "key"))).distinct()
    of_user = editors.join(_groups(keys, "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component"))
    rows = open_.select("edit_id", "user_id", "username", "held", "edited_at").union(starts.select(
        F.lit(None).cast("bigint"), "user_id", "username", F.lit(False), F.lit(None).cast("timestamp_ntz")))
    grouped = _with_size(rows.join(of_user, "user_id"))
    small, large = grouped.where("_large is null"), grouped.where("_large")
    results = (small.repartition("component")
               .sortWithinPartitions(F.col("edit_id").isNotNull(), "edited_at", "edit_id")
               .select(F.isnull("edit_id").alias("start"), F.coalesce("edit_id", F.lit(0)).alias("edit_id"), "user_id", "username", "held")
               .mapInPandas(_replay_edits, "edit_id bigint, taken boolean"))
    if not large.isEmpty():
        results = results.union(_edits_in_rounds(large.where("edit_id is not null"),
                                                 large.where("edit_id is null").select("user_id", "username")))
    decided = _checkpoint(checked.join(results, "edit_id", "left").select(
        "edit_id", "user_id", "username", "edited_at",
        F.coalesce("reason", F.when(F.col("taken"), "name_taken")).alias("reason")))
    status = (F.when(F.col("reason").isNull(), "accepted")
              .when(F.col("reason").isin("unknown_user", "no_change"), "skipped").otherwise("rejected"))
    final = (decided.where("reason is null").groupBy("user_id")
             .agg(F.max_by("username", F.struct("edited_at", "edit_id")).alias("_new")))
    out = (users.join(final, "user_id", "left")
           .select("user_id", F.coalesce("_new", "username").alias("username"), "email", "created_at"))
    return out, decided.select("edit_id", "user_id", "username", status.alias("status"), "reason")
