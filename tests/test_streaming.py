import random

import pytest

from cinesift.operators import events as evo
from cinesift.operators import ratings as rto
from cinesift.plans import preferences, ratings, streams
from cinesift.streaming import action_stream as st
from tests.compare import assert_same, rows
from tests.streams_support import EVENTS, ev, land, landed, log_df, movies_df, users_df


def batch_weights(spark):
    acc = evo.accepted_events(log_df(spark), users_df(spark), movies_df(spark))
    return evo.genre_weights(evo.scored_events(acc))


def start_stream(spark, start, folder, cfg):
    stream = st.read_action_stream(spark, landed(folder), files_per_batch=1)
    return start(stream, users_df(spark), movies_df(spark), cfg)


def run(spark, start, batches):
    folder = land(spark, batches)
    cfg = streams.config(spark, "test-stream")
    st.drain(start_stream(spark, start, folder, cfg))
    return cfg


def splits(seed):
    rnd = random.Random(seed)
    evs = EVENTS + [EVENTS[2], EVENTS[5]]  # replays of logs 3 and 6, delivered again later
    rnd.shuffle(evs)
    cuts = sorted(rnd.sample(range(1, len(evs)), 3))
    return [evs[a:b] for a, b in zip([0] + cuts, cuts + [len(evs)])]


def test_hand_worked_weights(spark):
    got = {(r.user_id, r.genre_name): r.weight for r in batch_weights(spark).collect()}
    # log 9 (late) precedes nothing with a smaller id; log 4 sees log 3; log 13 is user 3's first
    assert got[(1, "Action")] == 1 + 5 + 12 - 6 + 3
    assert got[(1, "")] == 1
    assert got[(2, "Drama")] == 24
    assert got[(3, "Drama")] == 10 + 13.5
    assert got[(3, "")] == 13.5


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_streamed_weights_equal_batch_for_any_cut_and_order(spark, seed):
    cfg = run(spark, st.stream_genre_weights, splits(seed))
    got = st.weights_table(spark, cfg.out).drop("updated_at").toPandas()
    assert rows(got) == rows(batch_weights(spark).toPandas())


def test_stop_and_restart_on_the_checkpoint(spark):
    batches = splits(6)
    folder = land(spark, batches[:2])
    cfg = streams.config(spark, "test-restart")
    st.drain(start_stream(spark, st.stream_genre_weights, folder, cfg))
    land(spark, batches[2:], folder, first=2)
    st.drain(start_stream(spark, st.stream_genre_weights, folder, cfg))
    got = st.weights_table(spark, cfg.out).drop("updated_at").toPandas()
    assert rows(got) == rows(batch_weights(spark).toPandas())


def test_failed_batch_is_retried_without_double_counting(spark):
    folder = land(spark, splits(3))
    cfg = streams.config(spark, "test-retry")
    state = {"failed": False}

    def fail_once(batch_id):
        if batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("failure injected after the batch's write")

    cfg.on_batch_written = fail_once
    with pytest.raises(Exception):
        st.drain(start_stream(spark, st.stream_genre_weights, folder, cfg))
    assert state["failed"]
    st.drain(start_stream(spark, st.stream_genre_weights, folder, cfg))
    got = st.weights_table(spark, cfg.out).drop("updated_at").toPandas()
    assert rows(got) == rows(batch_weights(spark).toPandas())


def test_ingest_writes_log_rejections_and_ratings(spark):
    cfg = run(spark, lambda s, u, m, c: st.stream_ingest(s, u, m, spark.createDataFrame(
        [(1, 1, 10, 3.0, None), (2, 2, 13, 4.0, None)], "rating_id bigint, user_id bigint, movie_id bigint, "
        "rating double, rated_at timestamp_ntz"), c), splits(7))
    validated = evo.validate_events(log_df(spark), users_df(spark), movies_df(spark))
    log = st.accepted_log(spark, cfg.out)
    assert rows(log.toPandas()) == rows(validated.filter("accepted").select(*evo.EVENT_COLUMNS).toPandas())
    rejected = spark.read.parquet(f"{cfg.out}/rejected").select("log_id", "reject_reason")
    assert rows(rejected.toPandas()) == rows(
        validated.filter("not accepted").select("log_id", "reject_reason").toPandas())
    got = streams.ingested_ratings(spark, cfg.out).select("user_id", "movie_id", "rating", "rated_at")
    stored = spark.createDataFrame([(1, 1, 10, 3.0, None), (2, 2, 13, 4.0, None)],
                                   "rating_id bigint, user_id bigint, movie_id bigint, rating double, "
                                   "rated_at timestamp_ntz")
    want = rto.upsert_ratings(stored, evo.rating_history(validated.filter("accepted").select(*evo.EVENT_COLUMNS)))
    assert rows(got.toPandas()) == rows(want.select("user_id", "movie_id", "rating", "rated_at").toPandas())
    ids = {(r.user_id, r.movie_id): r.rating_id for r in streams.ingested_ratings(spark, cfg.out).collect()}
    assert ids[(1, 10)] == 1 and ids[(2, 13)] == 2
    assert len(set(ids.values())) == len(ids)


def test_rating_state_equals_batch(spark):
    cfg = run(spark, st.stream_rating_deltas, splits(4))
    got = st.rating_state_table(spark, cfg.out).toPandas()
    hist = evo.rating_history(evo.accepted_events(log_df(spark), users_df(spark), movies_df(spark)))
    want = st.pair_rating_state(hist).toPandas()
    assert rows(got[want.columns]) == rows(want)


def test_click_counts_equal_batch(spark):
    cfg = run(spark, st.stream_click_counts, splits(5))
    got = st.click_count_table(spark, movies_df(spark), cfg.out).toPandas()
    acc = evo.accepted_events(log_df(spark), users_df(spark), movies_df(spark))
    want = rto.refresh_click_count(movies_df(spark), acc).select("movie_id", "click_count").toPandas()
    assert rows(got) == rows(want)


RATINGS = "rating_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"


def ingest(spark):
    return lambda s, u, m, c: st.stream_ingest(s, u, m, spark.createDataFrame([(1, 1, 10, 3.0, None)], RATINGS), c)


def test_rejected_replay_is_quarantined_once(spark):
    cfg = run(spark, ingest(spark), [[EVENTS[9]], [EVENTS[0]], [EVENTS[9]]])
    assert [r.log_id for r in spark.read.parquet(f"{cfg.out}/rejected").collect()] == [10]


def test_log_without_accepted_events_is_empty(spark):
    cfg = run(spark, ingest(spark), [[EVENTS[9]]])
    assert st.accepted_log(spark, cfg.out).columns == evo.EVENT_COLUMNS
    assert st.accepted_log(spark, cfg.out).isEmpty()
    assert streams.ingested_ratings(spark, cfg.out).count() == 1


def test_batch_shows_in_log_and_ratings_or_in_neither(spark, monkeypatch):
    folder, cfg = land(spark, [[EVENTS[2]], [EVENTS[5]]]), streams.config(spark, "test-atomic")
    real = st.upsert_by_log_id

    def fail_on_second(stored, changes, last_id):
        if changes.first().log_id == 6:
            raise RuntimeError("failure injected between the two writes")
        return real(stored, changes, last_id)

    monkeypatch.setattr(st, "upsert_by_log_id", fail_on_second)
    with pytest.raises(Exception):
        st.drain(start_stream(spark, ingest(spark), folder, cfg))
    assert [r.log_id for r in st.accepted_log(spark, cfg.out).collect()] == [3]
    assert {(r.user_id, r.rating) for r in streams.ingested_ratings(spark, cfg.out).collect()} == {(1, 4.0)}
    monkeypatch.setattr(st, "upsert_by_log_id", real)
    st.drain(start_stream(spark, ingest(spark), folder, cfg))
    assert {r.log_id for r in st.accepted_log(spark, cfg.out).collect()} == {3, 6}
    assert {(r.user_id, r.rating) for r in streams.ingested_ratings(spark, cfg.out).collect()} == {(1, 4.0), (2, 5.0)}


def test_batch_writes_only_its_changes_and_folding_keeps_the_state(spark):
    folder, cfg = land(spark, splits(8)), streams.config(spark, "test-fold")
    cfg.fold_every = 2
    st.drain(start_stream(spark, st.stream_genre_weights, folder, cfg))
    land(spark, [[ev(20, 3, 11, "CLICK", None, "Noir", 30)]], folder, first=9)
    st.drain(start_stream(spark, st.stream_genre_weights, folder, cfg))
    last = spark.read.parquet(f"{cfg.out}/weights").where("batch_id = 4").collect()
    assert [(r.user_id, r.genre_name) for r in last] == [(3, "Noir")]
    got = {(r.user_id, r.genre_name): r.weight for r in st.weights_table(spark, cfg.out).collect()}
    want = {(r.user_id, r.genre_name): r.weight for r in batch_weights(spark).collect()}
    want[(3, "Noir")] = want.get((3, "Noir"), 0) + last[0].weight
    assert got == pytest.approx(want)


def test_lost_state_is_an_error(spark):
    cfg = run(spark, st.stream_click_counts, [[EVENTS[0]]])
    st.publish(spark, cfg.out, 5, ["click_counts"])  # no such part: nothing to publish
    assert st.click_counts(spark, cfg.out).count() == 1
    lost = streams.config(spark, "test-lost")
    spark.read.parquet(f"{cfg.out}/published").write.partitionBy("batch_id").parquet(f"{lost.out}/published")
    with pytest.raises(RuntimeError, match="has lost"):
        st.click_counts(spark, lost.out)


def test_stream_jobs_match_sql_at_sf001(spark, sf001):
    assert_same(streams.stream_rating_deltas(spark, sf001), sf001, streams.STREAM_RATING_DELTAS_SQL)
    assert_same(streams.stream_click_counts(spark, sf001), sf001, ratings.REFRESH_CLICK_COUNT_SQL)
    assert_same(streams.ingest_action_stream(spark, sf001), sf001, streams.INGEST_ACTION_STREAM_SQL)
    got = streams.stream_genre_weights(spark, sf001).drop("updated_at")
    assert_same(got, sf001, preferences.GENRE_WEIGHTS_SQL)


@pytest.mark.parametrize("start, tables", [(ingest, ["log", "rejected"]),
                                           (lambda spark: st.stream_genre_weights, ["seen_ids", "rating_history"])])
def test_files_of_a_batch_do_not_grow_with_the_distance_of_its_ids(spark, start, tables):
    # Made-up actions of 60 movies whose ids are far apart, half of them unknown.
    events = [ev(i << 22, 1 + i % 3, 10 + i % 8, "RATING", 3, "Drama", i) for i in range(1, 61)]
    cfg = run(spark, start(spark), [events])
    for table in tables:
        assert len(spark.read.parquet(f"{cfg.out}/{table}").inputFiles()) <= 8


def test_history_holds_only_the_pairs_that_a_batch_rates(spark):
    # Made-up ratings of 400 pairs, far more than there are buckets.
    events = log_df(spark, [ev(i, i, 10, "RATING", 3, "Drama", i) for i in range(400)])
    out = streams.config(spark, "test-history").out
    st._record_ratings(out, 0, events)
    st.publish(spark, out, 0, ["rating_history"])
    assert [r.user_id for r in st._rating_history_before(spark, out, 1, events.where("user_id = 7")).collect()] == [7]
