import pytest

from cinesift.plans import preferences as pf
from tests.compare import assert_same

CASES = [
    (pf.validate_events, pf.VALIDATE_EVENTS_SQL),
    (pf.scan_log_range, pf.SCAN_LOG_RANGE_SQL),
    (pf.log_high_water_mark, pf.LOG_HIGH_WATER_MARK_SQL),
    (pf.rating_history, pf.RATING_HISTORY_SQL),
    (pf.previous_rating, pf.PREVIOUS_RATING_SQL),
    (pf.event_scores, pf.EVENT_SCORES_SQL),
    (pf.genre_weights, pf.GENRE_WEIGHTS_SQL),
    (pf.user_top_genres, pf.USER_TOP_GENRES_SQL),
    (pf.accumulate_genre_weights, pf.ACCUMULATE_GENRE_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
