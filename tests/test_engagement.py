from collections import Counter
from itertools import permutations

import pytest

from cinesift.operators import engagement as en
from cinesift.plans import engagement as ep
from tests.compare import assert_same

CASES = [
    (ep.also_liked_movies, ep.ALSO_LIKED_SQL),
    (ep.search_click_through, ep.SEARCH_CLICK_THROUGH_SQL),
    (ep.recommendation_engagement, ep.RECOMMENDATION_ENGAGEMENT_SQL),
    (ep.user_genre_profile_drift, ep.PROFILE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_also_liked_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(en, "_PAIRS", 100)
    # Made-up likes: everyone likes movie 0, and some likes come twice.
    likes = [(u, m) for u in range(40) for m in {0, u % 7 + 1, u * u % 11 + 8, u * 3 % 13 + 19}]
    found = en.also_liked(spark.createDataFrame([(*x, "LIKE") for x in likes + likes[:9]],
                                                "user_id bigint, movie_id bigint, action_type string"), k=3)
    # Counts of pairs stay inside the groups: no join makes a row for each pair.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    users = Counter(m for _, m in likes)
    shared = Counter(p for u in range(40) for p in permutations([m for v, m in likes if v == u], 2))
    wanted = []
    for movie in users:
        partners = [(-round(n / (users[a] * users[b]) ** 0.5, 9), b, n) for (a, b), n in shared.items() if a == movie]
        wanted += [(movie, rank, b, n) for rank, (_, b, n) in enumerate(sorted(partners)[:3], 1)]
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(wanted)
