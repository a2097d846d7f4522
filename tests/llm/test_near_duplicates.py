"""Near duplicates among texts that share a passage, against a comparison of all pairs."""

import random

from cinesift.llm import near_duplicates as nd
from cinesift.llm.near_duplicates import by_half_hashes, near_duplicates


def _components(sets):
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_shared_passages_do_not_hide_or_make_links(spark):
    draw = random.Random(5)

    def text(n):
        return [f"w{draw.randrange(5000)}" for _ in range(n)]

    passage = text(60)
    rows = [passage + text(draw.choice([4, 12, 20, 80])) for _ in range(40)]
    for changes in (1, 2, 3, 4, 5) * 5:
        copy = list(draw.choice(rows[:8]))
        for _ in range(changes):
            copy[draw.randrange(len(copy))] = "changed"
        rows.append(copy)
    sets = {i: {tuple(r[k:k + 5]) for k in range(len(r) - 4)} for i, r in enumerate(rows)}
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), label) for i, label in _components(sets).items()}


def test_large_sets_near_the_threshold_are_compared_by_whole_hashes(spark):
    # Two sets of a million reach 0.75 with 857,143 shared shingles; some 230 halves of hashes match by chance.
    rows = [(i, -i, 1_000_000, 1_000_000, 857_143 + more) for i, more in enumerate((-5000, -100, 100, 5000))]
    rows += [(i, -i, 1000, 1000, 858 + more) for i, more in enumerate((-9, 0, 9), 4)]
    links, unsure = by_half_hashes(spark.createDataFrame(rows, "a bigint, b bigint, n_a int, n_b int, both int"))
    assert {r.a for r in links.collect()} == {3, 6}
    assert {r.a for r in unsure.collect()} == {1, 2, 5}


def test_texts_that_only_share_a_passage_are_not_compared_in_full(spark, monkeypatch):
    draw, compared, verified = random.Random(7), [], nd._verified

    def counted(texts, rows, pairs, width):
        compared.append(pairs.count())
        return verified(texts, rows, pairs, width)

    monkeypatch.setattr(nd, "_verified", counted)
    passage = " ".join(f"p{i}" for i in range(100))
    rows = [f"{passage} " + " ".join(f"w{draw.randrange(10**6)}" for _ in range(30)) for _ in range(200)]
    rows += [r.rsplit(" ", 3)[0] + " edited" for r in rows[:10]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: i if i < 200 else i - 200 for i in range(210)}
    assert sum(compared) <= 100  # of 21,945 pairs
