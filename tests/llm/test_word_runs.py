"""Word runs against a search for every period, on small texts made up here."""

import random

import numpy as np

from cinesift.llm.queries import describe_runs
from cinesift.llm.word_runs import find_word_runs, lyndon_lengths, word_runs


def _longest_lyndon(word):
    n = len(word)
    return [max(j - i for j in range(i + 1, n + 1) if all(word[i:j] < word[k:j] for k in range(i + 1, j))) for i in range(n)]


def _runs(words, repeats, least):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            own = words[start:end + period]
            shorter = any(own[p:] == own[:-p] for p in range(1, period))
            if len(own) >= max(least, repeats * period) and not shorter:
                found.append((start, len(own), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    draw = random.Random(11)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(1, 30))]
        yield words[:draw.randrange(8)] + words[:draw.randrange(1, 6)] * draw.randrange(1, 8) + words[:5]


def test_lyndon_lengths():
    for words in _texts():
        ranks = np.unique(words, return_inverse=True)[1].tolist()
        assert lyndon_lengths(ranks) == _longest_lyndon(ranks)
    assert lyndon_lengths([]) == []


def test_runs_equal_a_search_for_every_period():
    for words in _texts():
        numbers = {}
        ids = np.array([numbers.setdefault(w, i) for i, w in enumerate(words)], np.int64)
        for repeats, least in ((4, 6), (3, 3)):
            assert word_runs(ids, repeats, least) == _runs(words, repeats, least)


def test_texts_keep_one_root_of_each_run(spark):
    rows = [(1, "x a b a\tb a b  a b a y", "c"), (2, None, "c"), (3, " \n", "c"), (4, "one two", "c"), (4, "one two", "c"),
            (None, "go " * 6, "c"), (5, "Go go go go go go é", "c"), (6, "a b a b a b a", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in find_word_runs(docs).collect())
    assert found == [(0, [(0, 6, 1)], "go"), (1, [(1, 9, 2)], "x a b y"), (2, [], ""), (3, [], ""), (4, [], "one two"),
                     (4, [], "one two"), (5, [], "Go go go go go go é"), (6, [], "a b a b a b a")]
    longest = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in describe_runs(docs).collect()}
    assert longest[1] == (1, 1, 9, 2, 4500) and longest[2] == (0, None, None, None, None)
    assert find_word_runs(docs.where("false")).count() == 0
