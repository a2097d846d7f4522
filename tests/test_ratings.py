import pytest

from cinesift.plans import ratings as rp
from cinesift.plans import recommendations as rc
from tests.compare import assert_same

CASES = [
    (rp.upsert_ratings, rp.UPSERT_RATINGS_SQL),
    (rp.user_movie_state, rp.USER_MOVIE_STATE_SQL),
    (rp.training_ratings, rp.TRAINING_RATINGS_SQL),
    (rp.movie_avg_rating, rp.MOVIE_AVG_RATING_SQL),
    (rp.refresh_avg_rating, rp.REFRESH_AVG_RATING_SQL),
    (rp.avg_rating_with_events, rp.AVG_RATING_WITH_EVENTS_SQL),
    (rp.refresh_click_count, rp.REFRESH_CLICK_COUNT_SQL),
    (rp.popular_movies, rp.POPULAR_MOVIES_SQL),
    (rp.popular_after_clicks, rp.POPULAR_AFTER_CLICKS_SQL),
    (rc.publish_recommendations, rc.PUBLISH_RECOMMENDATIONS_SQL),
    (rc.latest_recommendations, rc.LATEST_RECOMMENDATIONS_SQL),
    (rc.popular_fallback, rc.POPULAR_FALLBACK_SQL),
    (rc.serve_recommendations, rc.SERVE_RECOMMENDATIONS_SQL),
    (rc.movie_cards, rc.MOVIE_CARDS_SQL),
    (rc.recommendation_lists, rc.RECOMMENDATION_LISTS_SQL),
    (rc.rerank_by_genre, rc.RERANK_BY_GENRE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
