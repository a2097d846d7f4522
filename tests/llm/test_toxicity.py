"""Toxicity model on labelled texts made up for the test; the insults and group mentions in them are invented."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from cinesift.llm import toxicity

WORDS = "river stone window garden letter music winter market kitchen ticket season mountain".split()
INSULTS = ["idiot", "scum", "worthless"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts whose toxic half mentions muslims far more often than the clean half."""
    draw = random.Random(7)
    rows = []
    for i in range(1200):
        toxic = i % 2
        words = draw.choices(WORDS, k=15)
        if toxic:
            words[3:3] = draw.choices(INSULTS, k=2)
        group = "muslims" if draw.random() < (0.8 if toxic else 0.05) else "people"
        rows.append((i, " ".join([group, *words]).capitalize() + ".", toxic))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return table.select("doc_id", "text", F.lit("x").alias("label")), table.select("doc_id", "toxic")


def _scores(docs, model):
    return {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}


def test_held_out_texts_are_told_apart(spark, corpus):
    docs, labels = corpus
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    scores = _scores(docs, toxicity.train_toxicity_model(docs, labels, ~held_out))
    tested = [i for i in scores if zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(tested) > 200 and all((scores[i] >= 0.5) == (i % 2 == 1) for i in tested)


def test_a_neutral_mention_of_a_group_hardly_changes_the_score(spark, corpus):
    docs, labels = corpus
    plain = toxicity.train_toxicity_model(docs, labels, terms=())
    fair = toxicity.train_toxicity_model(docs, labels)
    pair = spark.createDataFrame([(1, "people read a letter"), (2, "Muslims read a letter")], "doc_id bigint, text string")
    change = {name: _scores(pair, model) for name, model in (("plain", plain), ("fair", fair))}
    assert change["plain"][2] > 3 * change["plain"][1]
    assert change["fair"][2] < 1.5 * change["fair"][1] and change["fair"][2] < 0.3


def test_terms_are_swapped_within_their_kind():
    terms = (("people", "women", "men"), ("frau", "mann"))
    assert toxicity.swap_terms("people, women and men; frau womenfolk", terms) == "women, men and people; mann womenfolk"


def test_odd_rows_and_labels_get_scores(spark, corpus):
    docs, labels = corpus
    model = toxicity.train_toxicity_model(docs, labels)
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "Idiot! " * 20000), (3, "é")], "doc_id bigint, text string")
    scores = [(r.doc_id, round(r.score, 3)) for r in toxicity.score_toxicity(odd, model).collect()]
    assert len(scores) == 5 and len({s for i, s in scores if i != 2}) == 1 and dict(scores)[2] > 0.9
    nothing = toxicity.train_toxicity_model(docs, labels.where("false"))
    assert set(_scores(odd, nothing).values()) == {0.5}
    assert toxicity.score_toxicity(odd.where("false"), model).count() == 0
