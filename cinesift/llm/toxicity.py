"""Toxicity classifier whose scores don't hang on which group of people a text mentions.

A logistic model weighs how often a text uses the word beginnings that tell toxic texts from others.
In labelled texts that mention a group, the group's name is swapped for another one of its kind, and
training penalises the change of the score. A name that stands in many toxic texts then gets no weight
of its own, and neutral mentions of it stay clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.words import mixed, words_of
from cinesift.session import new_work_path

#: Names of groups of people that can stand for each other, and a neutral word, by language and kind.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees",
     "africans", "asians", "europeans", "americans", "gays", "lesbians"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "atheist", "immigrant", "refugee"),
    ("local", "black", "white", "asian", "african", "latino", "gay", "lesbian", "straight", "transgender", "jewish",
     "disabled", "blind", "deaf", "old", "young"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge"),
    ("personnes", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados"),
)
#: A word counts by its first bytes, from SHORTEST to LONGEST of them.
SHORTEST, LONGEST = 3, 10
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def word_beginnings(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First text, number of texts, and the place and hash of every beginning of a word, some texts at a time."""
    for part in words_of(texts):
        data, bounds = part.data, part.byte_bounds
        inside = np.concatenate([_IN_WORD[data], [False]])
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        borders = bounds[:-1][bounds[:-1] < len(data)]
        first[borders] = inside[borders]
        at = np.flatnonzero(first)
        place = np.searchsorted(bounds, at, "right") - 1
        until = bounds[place + 1]
        hashes, places, value = [], [], np.zeros(len(at), np.uint64)
        for size in range(1, LONGEST + 1):
            value = (value + data[at] + np.uint64(1)) * _BASE
            if size >= SHORTEST:
                hashes.append(mixed(value))
                places.append(place)
            at = at + 1
            more = (at < until) & inside[at]
            at, place, until, value = at[more], place[more], until[more], value[more]
        yield part.first_text, len(bounds) - 1, np.concatenate(places), np.concatenate(hashes).view(np.int64)


def _found(hashes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``hashes`` that hold a chosen one, and which; ``chosen`` is sorted."""
    at = np.searchsorted(chosen, hashes)
    hit = np.flatnonzero(np.append(chosen, 0)[at] == hashes)
    hit = hit[at[hit] < len(chosen)]
    return hit, at[hit]


def text_vectors(texts: pa.Array, chosen: np.ndarray) -> np.ndarray:
    """For each text, the logarithm of 1 + how often it has each of the chosen beginnings."""
    out = np.zeros((len(texts), len(chosen)), np.float32)
    for first, n, places, hashes in word_beginnings(texts):
        hit, which = _found(hashes, chosen)
        counts = np.bincount(places[hit] * len(chosen) + which, minlength=n * len(chosen))
        out[first:first + n] = np.log1p(counts.reshape(n, len(chosen)))
    return out


def swap_terms(text: str, terms: Sequence[Sequence[str]]) -> str:
    """The text with every name of a group replaced by the next one of its kind."""
    after = {a: b for kind in terms for a, b in zip(kind, [*kind[1:], kind[0]])}
    return re.sub(r"\w+", lambda word: after.get(word[0], word[0]), text)


@dataclass
class ToxicityModel:
    """Sorted hashes of word beginnings, their weights, and the score of a text without any (as log odds)."""

    chosen: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text (lower case, no nulls) is toxic."""
        return 1 / (1 + np.exp(-(text_vectors(texts, self.chosen) @ self.weights + self.base)))


def fit_toxicity_model(chosen: np.ndarray, vectors: np.ndarray, labels: np.ndarray, changes: np.ndarray,
                       penalty: float = 10.0, smooth: float = 1.0, rounds: int = 30) -> ToxicityModel:
    """Weights of the least logistic loss, plus ``penalty`` times the squared score changes, by Newton steps.

    ``changes`` hold the vector of a text less that of its swapped form. Without texts of both labels
    every text scores their (smoothed) share.
    """
    mean = (labels.sum() + 1) / (len(labels) + 2)
    weights, base = np.zeros(len(chosen)), float(np.log(mean / (1 - mean)))
    if len(np.unique(labels)) < 2:
        return ToxicityModel(chosen, weights, base)
    held = smooth * np.eye(len(chosen)) + penalty * changes.T.astype(np.float64) @ changes
    x = np.column_stack([vectors, np.ones(len(vectors))]).astype(np.float64)
    held = np.pad(held, (0, 1))
    solution = np.append(weights, base)

    def loss(w: np.ndarray) -> float:
        total = x @ w
        return float((np.logaddexp(0, total) - labels * total).sum() + w @ held @ w / 2)

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ solution))
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + held
        step = np.linalg.solve(curve, x.T @ (labels - p) - held @ solution)
        size = 1.0
        while size > 1e-3 and loss(solution + size * step) > loss(solution):
            size /= 2
        solution = solution + size * step
        if np.abs(size * step).max() < 1e-4:
            break
    return ToxicityModel(chosen, solution[:-1].astype(np.float32), float(solution[-1]))


def _texts_with(batches: Iterator[pa.RecordBatch], chosen: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """How many texts of a task have each beginning, of all or of the chosen ones."""
    for batch in batches:
        for _, _, places, hashes in word_beginnings(batch.column(0)):
            if chosen is not None:
                hit, which = _found(hashes, chosen)
                places, hashes = places[hit], chosen[which]
            order = np.lexsort((places, hashes))
            places, hashes = places[order], hashes[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (places[1:] != places[:-1])
            found, counts = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts, pa.int64())], ["beginning", "n"])


def _counts(texts: DataFrame, chosen: np.ndarray | None = None) -> DataFrame:
    return (texts.select("text").mapInArrow(partial(_texts_with, chosen=chosen), "beginning bigint, n bigint")
            .groupBy("beginning").agg(F.sum("n").alias("n")))


def telling_beginnings(sample: DataFrame, features: int, least_share: float = 0.01) -> np.ndarray:
    """Sorted hashes of the beginnings whose share of texts differs most between labels, measured in deviations.

    Only those in ``least_share`` of the toxic texts (and in two) are compared, so few are collected.
    """
    toxic, clean = sample.where("label = 1"), sample.where("label = 0")
    n_toxic, n_clean = toxic.count(), max(1, clean.count())
    common = _counts(toxic).where(F.col("n") >= max(2, least_share * n_toxic)).toPandas().sort_values("beginning")
    chosen, in_toxic = common["beginning"].to_numpy(np.int64), common["n"].to_numpy(np.float64)
    others = _counts(clean, chosen).toPandas()
    in_clean = np.zeros(len(chosen))
    in_clean[np.searchsorted(chosen, others["beginning"].to_numpy(np.int64))] = others["n"]
    telling = np.abs(in_toxic / max(1, n_toxic) - in_clean / n_clean) / np.sqrt(in_toxic + in_clean + 1)
    return np.sort(chosen[np.argsort(-telling, kind="stable")[:features]])


def _vectors(batches: Iterator[pa.RecordBatch], chosen: np.ndarray, terms: Sequence[Sequence[str]]) -> Iterator[pa.RecordBatch]:
    def lists(values: np.ndarray) -> pa.Array:
        ends = np.arange(len(values) + 1, dtype=np.int32) * len(chosen)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))

    for batch in batches:
        own = text_vectors(batch.column(0), chosen)
        swapped = pa.array([swap_terms(text.as_py(), terms) for text in batch.column(0)], pa.string())
        yield pa.RecordBatch.from_arrays([lists(own), lists(own - text_vectors(swapped, chosen)), batch.column(1)],
                                         ["vector", "change", "label"])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, train: Column | None = None, label: str = "toxic",
                         terms: Sequence[Sequence[str]] = IDENTITY_TERMS, sample_rows: int = 20_000,
                         features: int = 500) -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled documents (all, if there are fewer), taken by a hash of their id.

    ``train`` says which ids may be learnt from. An id with several labels counts by their mean,
    rounded; rows without a label or an id are left out.
    """
    spark = docs.sparkSession
    marks = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    marks = marks.where(train) if train is not None else marks
    share = sample_rows / max(sample_rows, marks.count())
    marks = (marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
             .groupBy("doc_id").agg(F.round(F.avg(label)).cast("double").alias("label")))
    path = new_work_path(spark, "labelled-texts")
    docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text")).join(
        F.broadcast(marks), "doc_id").select("text", "label").write.parquet(path)
    sample = spark.read.schema("text string, label double").parquet(path)
    chosen = telling_beginnings(sample, features)
    rows = sample.mapInArrow(partial(_vectors, chosen=chosen, terms=terms),
                             "vector array<float>, change array<float>, label double").toArrow()

    def matrix(name: str) -> np.ndarray:
        return rows.column(name).combine_chunks().flatten().to_numpy().reshape(rows.num_rows, len(chosen))

    changes = matrix("change")
    return fit_toxicity_model(chosen, matrix("vector"), rows.column("label").to_numpy(), changes[changes.any(axis=1)])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: the probability that each text is toxic; null and empty texts get the model's base.

    Repeated rows and rows without an id give a row each; other columns are ignored. The model has a
    few kilobytes, whatever the data's size.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)), pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
            .mapInArrow(scores, "doc_id bigint, score double"))
