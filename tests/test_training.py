import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesift.operators import als
from cinesift.plans import training as tp


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    training, model = tp._fit(spark, sf001)
    return training, model


def test_factors_cover_exactly_the_training_ids(spark, sf001, fitted):
    training, model = fitted
    f = als.factors(model)
    users = {r.id for r in f.filter("kind = 'user'").collect()}
    movies = {r.id for r in f.filter("kind = 'movie'").collect()}
    assert users == {r.user_id for r in training.select("user_id").distinct().collect()}
    assert movies == {r.movie_id for r in training.select("movie_id").distinct().collect()}
    assert all(len(r.features) == 10 for r in f.collect())


def test_training_error_beats_the_global_mean(fitted):
    training, model = fitted
    m, b = als.training_rmse(model, training)
    assert m < b


def test_top_n_lists_are_exact_given_the_factors(spark, fitted):
    training, model = fitted
    lists = als.top_n(model, 20).toPandas()
    f = als.factors(model).toPandas()
    u = {r.id: np.array(r.features, dtype=np.float64) for r in f[f.kind == "user"].itertuples()}
    m = {r.id: np.array(r.features, dtype=np.float64) for r in f[f.kind == "movie"].itertuples()}
    ids = np.array(sorted(m))
    mat = np.stack([m[i] for i in ids])
    assert set(lists.user_id) == set(u)
    for uid, grp in lists.groupby("user_id"):
        grp = grp.sort_values("rank")
        assert list(grp["rank"]) == list(range(1, min(20, len(ids)) + 1))
        assert grp.movie_id.is_unique
        assert (np.diff(grp.score.values) <= 1e-9).all()
        scores = mat @ u[uid]
        got = dict(zip(grp.movie_id, grp.score))
        for mid, s in got.items():
            assert abs(s - scores[np.searchsorted(ids, mid)]) <= 1e-5 * max(1.0, abs(s))
        last = grp.score.values[-1]
        unlisted = scores[~np.isin(ids, grp.movie_id.values)]
        assert (unlisted <= last + 1e-5 * max(1.0, abs(last))).all()


def test_refit_with_same_seed_gives_same_factors(spark, fitted):
    training, model = fitted
    again = als.fit_als(training)
    a = {(r.kind, r.id): list(r.features) for r in als.factors(model).collect()}
    b = {(r.kind, r.id): list(r.features) for r in als.factors(again).collect()}
    assert a == b


def test_empty_training_set_fits_nothing(spark, fitted):
    training, _ = fitted
    assert als.fit_als(training.limit(0)) is None


def test_refresh_publishes_one_list_per_trained_user(spark, sf001, fitted):
    training, _ = fitted
    batch = tp.refresh_recommendations(spark, sf001)
    assert batch.select("user_id").distinct().count() == training.select("user_id").distinct().count()
    assert batch.filter(F.col("batch_run_at") != F.lit(tp.RUN_AT)).count() == 0


def test_blocked_top_n_equals_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    uf = rng.normal(size=(37, 4)).round(2)
    mf = rng.normal(size=(53, 4)).round(2)
    mf[7] = mf[8]  # an exact tie, broken by the smaller movie id
    users = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(uf)],
                                  "user_id bigint, features array<float>")
    movies = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(mf)],
                                   "movie_id bigint, features array<float>")
    got = als.top_n_from_factors(users, movies, n=5, block=6).toPandas()
    uf32 = uf.astype(np.float32).astype(np.float64)
    mf32 = mf.astype(np.float32).astype(np.float64)
    for u in range(len(uf)):
        s = mf32 @ uf32[u]
        want = sorted(range(len(mf)), key=lambda m: (-s[m], m))[:5]
        assert list(got[got.user_id == u].sort_values("rank").movie_id) == want


def test_large_ids_train_and_come_back(spark):
    rows = [(u + (1 << 40), -m, float(1 + (u + m) % 5)) for u in range(12) for m in range(9) if (u * m) % 4]
    training = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    model = als.fit_als(training)
    lists = als.top_n(model, 3).collect()
    assert {r.user_id for r in lists} == {r[0] for r in rows} and {r.movie_id for r in lists} <= {r[1] for r in rows}
    own, mean = als.training_rmse(model, training)
    assert own < mean
