import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from cinesift.operators import accounts as ac
from cinesift.plans import accounts as ap
from cinesift.sources import read_table
from cinesift.sources.tables import SCHEMAS

WS = "\t\n\x0b\f\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def bad_email(e):
    return (e is None or len(e) > 100 or any(ch in WS for ch in e)
            or re.fullmatch(r"[^@]+@[^@.]+(\.[^@.]+)+", e, flags=re.S) is None)


def brute_signups(users, signups):
    emails = {u["email"] for u in users}
    names = {u["username"] for u in users}
    next_id = max([u["user_id"] for u in users] or [0])
    out = {}
    for s in sorted(signups, key=lambda s: (s["requested_at"], s["signup_id"])):
        e, n = s["email"], s["username"]
        if bad_email(e):
            r = "bad_email"
        elif n is None or n == "" or len(n) > 50:
            r = "bad_username"
        elif e in emails:
            r = "email_taken"
        elif n in names:
            r = "username_taken"
        else:
            r = None
        if r is None:
            next_id += 1
            emails.add(e)
            names.add(n)
            out[s["signup_id"]] = (True, None, next_id)
        else:
            out[s["signup_id"]] = (False, r, None)
    return out


def brute_edits(users, edits):
    name = {u["user_id"]: u["username"] for u in users}
    for e in sorted(edits, key=lambda e: (e["edited_at"], e["edit_id"])):
        n = e["username"]
        if e["user_id"] not in name or n is None or n == "" or len(n) > 50:
            continue
        if n != name[e["user_id"]] and n in name.values():
            continue
        name[e["user_id"]] = n
    return name


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("root_fixture", ["sf001", "odd"])
def test_signups_match_one_at_a_time(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    got = {r.signup_id: (r.accepted, r.reject_reason, r.user_id) for r in ap.register_users(spark, root).collect()}
    want = brute_signups(_rows(read_table(spark, root, "app_users")), _rows(read_table(spark, root, "signups")))
    assert got == want


@pytest.mark.parametrize("root_fixture", ["sf001", "odd"])
def test_edits_match_one_at_a_time(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    got = {r.user_id: r.username for r in ap.apply_profile_edits(spark, root).collect()}
    want = brute_edits(_rows(read_table(spark, root, "app_users")), _rows(read_table(spark, root, "profile_edits")))
    assert got == want


T0 = dt.datetime(2026, 1, 1)


def _users(spark, names):
    rows = [(i, n, f"{i}@mail.example", T0) for i, n in enumerate(names, 1)]
    return spark.createDataFrame(rows, SCHEMAS["app_users"])


def _edits(spark, rows):
    return spark.createDataFrame([(k, u, n, T0 + dt.timedelta(seconds=k)) for k, (u, n) in enumerate(rows)], SCHEMAS["profile_edits"])


@pytest.mark.parametrize("replayed", [ac.REPLAYED, 0], ids=["replayed", "in rounds"])
@pytest.mark.parametrize("seed", range(3))
def test_chained_conflicts(spark, seed, replayed, monkeypatch):
    # made-up accounts and requests with few names, some held by several accounts, so that conflicts chain
    monkeypatch.setattr(ac, "REPLAYED", replayed)
    rnd = random.Random(seed)
    names = ["ann", "bob", "cy", "Ann", "dee", "ann "]
    users = [{"user_id": i + 1, "username": n, "email": f"{n}{i}@mail.example", "created_at": T0}
             for i, n in enumerate(["ann", "bob", "cy", "ann", "bob", "eve"])]
    edits = [{"edit_id": k, "user_id": rnd.randint(1, 7), "username": rnd.choice(names + ["", None]),
              "edited_at": T0 + dt.timedelta(seconds=rnd.randint(0, 6))} for k in range(1, 30)]
    signups = [{"signup_id": k, "username": rnd.choice(names + ["", None, "x" * 51]),
                "email": rnd.choice(["a@b.c", "A@b.c", "b@c.d", "bad", "c@d.e", None, "a b@c.d", "ann0@mail.example"]),
                "requested_at": T0 + dt.timedelta(seconds=rnd.randint(0, 5))} for k in range(1, 30)]
    udf = spark.createDataFrame([tuple(u.values()) for u in users], SCHEMAS["app_users"])
    edf = spark.createDataFrame([tuple(e.values()) for e in edits], SCHEMAS["profile_edits"])
    sdf = spark.createDataFrame([tuple(s.values()) for s in signups], SCHEMAS["signups"])
    final, _ = ac.apply_username_edits(udf, edf)
    assert {r.user_id: r.username for r in final.collect()} == brute_edits(users, edits)
    got = {r.signup_id: (r.accepted, r.reject_reason, r.user_id) for r in ac.register_users(udf, sdf).collect()}
    assert got == brute_signups(users, signups)


def test_a_shared_name_is_free_once_nobody_has_it(spark):
    final, decisions = ac.apply_username_edits(
        _users(spark, ["ann", "ann", "cy"]), _edits(spark, [(2, "bob"), (3, "ann"), (1, "ann"), (1, "dee"), (3, "ann")]))
    assert {r.user_id: r.username for r in final.collect()} == {1: "dee", 2: "bob", 3: "ann"}
    assert [r.reason for r in sorted(decisions.collect())] == [None, "name_taken", None, None, None]


def test_domains_need_parts_between_their_dots(spark):
    mails = ["a@.", "a@x.", "a@x..y", "a@x", "a@.x.y", "a@x.y", "a@x.y.z", "a@@x.y", "a@x.y\n"]
    signups = spark.createDataFrame([(k, f"n{k}", m, T0) for k, m in enumerate(mails)], SCHEMAS["signups"])
    got = {r.signup_id: r.reject_reason for r in ac.register_users(_users(spark, ["ann"]), signups).collect()}
    assert [mails[k] for k, reason in sorted(got.items()) if reason is None] == ["a@x.y", "a@x.y.z"]


def test_a_long_chain_of_requests(spark):
    # Each request shares its e-mail with the one before it or its name with the one after it.
    rows = [(k, f"n{(k + 1) // 2}", f"{k // 2}@x.y", T0) for k in range(10_000)]
    got = ac.register_users(_users(spark, ["ann"]), spark.createDataFrame(rows, SCHEMAS["signups"])).collect()
    want = brute_signups([{"email": "1@mail.example", "username": "ann", "user_id": 1}],
                         [dict(zip(["signup_id", "username", "email", "requested_at"], r)) for r in rows])
    assert {r.signup_id: (r.accepted, r.reject_reason, r.user_id) for r in got} == want


def test_new_tables_land_in_the_given_folder(spark, sf0001, tmp_path):
    ap.register_users(spark, sf0001, f"{tmp_path}/signups")
    ap.apply_profile_edits(spark, sf0001, f"{tmp_path}/edits")
    users = read_table(spark, sf0001, "app_users").count()
    accepted = spark.read.parquet(f"{tmp_path}/signups/decisions").where("accepted").count()
    assert accepted > 0 and spark.read.parquet(f"{tmp_path}/signups/users").count() == users + accepted
    assert spark.read.parquet(f"{tmp_path}/edits/users").count() == users
    assert spark.read.parquet(f"{tmp_path}/edits/rejections").where("reason is null").count() == 0
