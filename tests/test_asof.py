import datetime as dt
import random

import pytest

from cinesift.operators import events as ev

T0 = dt.datetime(2026, 1, 1)


def brute_previous(rows):
    out = {}
    for e in rows:
        cands = [c for c in rows if c[1:3] == e[1:3] and c[4] < e[4] and c[0] < e[0]]
        best = max(cands, key=lambda c: (c[4], c[0]), default=None)
        out[e[0]] = (best[0], best[3]) if best else (None, None)
    return out


@pytest.mark.parametrize("seed,id_span", [(0, 100_000), (1, 100_000), (2, 100_000), (3, 20_000_000)])
def test_previous_rating_equals_brute_force_on_shuffled_times(spark, seed, id_span):
    # ids and times are deliberately out of step, with many equal times, so that events are
    # crossed on both sides and the fallback join is exercised too; the wide id span spreads one
    # pair's events over several id chunks of the two-level scan
    rnd = random.Random(seed)
    rows = []
    for log_id in rnd.sample(range(1, id_span), 400):
        user, movie = rnd.randint(1, 3), rnd.randint(1, 3)
        t = T0 + dt.timedelta(days=rnd.choice([0, 0, 1, 5]), seconds=rnd.randint(0, 6))
        rows.append((log_id, user, movie, float(rnd.randint(1, 10)) / 2, t))
    df = spark.createDataFrame(rows, "log_id bigint, user_id bigint, movie_id bigint, rating_value double, "
                                     "logged_at timestamp_ntz")
    got = {r.log_id: (r.prev_log_id, r.prev_rating) for r in ev.previous_rating(df).collect()}
    assert got == brute_previous(rows)
