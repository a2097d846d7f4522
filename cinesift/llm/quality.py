"""Quality classifier: a generalised additive model with pairwise interactions over text features.

Each feature is cut into bins by quantiles. Boosting goes round the features in turn; at each it
fits a shallow tree to the gradient by bin and adds it to that feature's lookup table, so the model
stays a sum of tables. Then the pairs of features that still explain most get tables of their own.
Scoring looks up a bin's value in each table and adds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.words import shingles, words_of
from cinesift.session import new_work_path

FEATURES = ("words", "word_length", "upper", "digits", "symbols", "exclamations", "bars", "stops", "other_ascii",
            "non_ascii", "lines", "same_as_last", "distinct_words", "distinct_pairs", "distinct_fives")
_CLASSES = np.full(256, 8, np.uint8)  # other ASCII characters
_CLASSES[128:] = 7
_CLASSES[97:123] = 9
_CLASSES[65:91] = 0
_CLASSES[48:58] = 1
_CLASSES[[ord(c) for c in "#$%&*<>@^_~=+{}[]\\/"]] = 2
_CLASSES[ord("!")] = 3
_CLASSES[ord("|")] = 4
_CLASSES[[ord(c) for c in ".,;:?"]] = 5
_CLASSES[10] = 6
_CLASSES[32] = 10


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of :data:`FEATURES` for each text (strings without nulls)."""
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for part in words_of(texts):
        n = len(part.byte_bounds) - 1
        sizes, words = np.diff(part.byte_bounds), np.diff(part.bounds)
        each = np.repeat(np.arange(n) * 11, sizes) + _CLASSES[part.data]
        counts = np.bincount(each, minlength=11 * n).reshape(n, 11)
        visible = np.maximum(1, sizes - counts[:, 10] - counts[:, 6])
        rows = out[part.first_text:part.first_text + n]
        rows[:, 0] = np.log1p(words)
        rows[:, 1] = visible / np.maximum(1, words)
        for column, kind in ((2, 0), (3, 1), (4, 2), (5, 3), (6, 4), (7, 5), (8, 8), (9, 7)):
            rows[:, column] = counts[:, kind] / visible
        rows[:, 10] = counts[:, 6] / np.maximum(1, words)
        same = np.concatenate([[0], np.cumsum(part.hashes[1:] == part.hashes[:-1]), [0]])
        pairs, fives = shingles(part, 2), shingles(part, 5)
        for i in range(n):
            a, b = part.bounds[i], part.bounds[i + 1]
            if a == b:
                continue
            rows[i, 11] = (same[b - 1] - same[a]) / (b - a)
            for column, (hashes, bounds) in ((12, (part.hashes, part.bounds)), (13, pairs), (14, fives)):
                own = np.sort(hashes[bounds[i]:bounds[i + 1]])
                rows[i, column] = (1 + np.count_nonzero(own[1:] != own[:-1])) / len(own)
    return out


@dataclass
class AdditiveModel:
    """Bin edges and a table for each feature, and tables for pairs of features on coarser bins."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, k], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.coarse[i], features[:, i], "right"),
                           np.searchsorted(self.coarse[j], features[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """Step of each bin: the bins are split ``leaves - 1`` times, each time where it gains most."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    value = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + smooth)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = value(a, at) + value(at, b) - value(a, b)
                k = int(gains.argmax())
                best = max(best, (float(gains[k]), int(at[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (w[b] - w[a] + smooth)
    return step


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 200, pair_rounds: int = 60,
                       pairs: int = 6, bins: int = 32, coarse_bins: int = 6, rate: float = 0.1,
                       smooth: float = 5.0) -> AdditiveModel:
    """Fit the model; without rows of both labels it scores everything by their (smoothed) share."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    width = features.shape[1]
    edges = [_edges(features[:, k], bins) if len(features) else np.zeros(0) for k in range(width)]
    coarse = [_edges(features[:, k], coarse_bins) if len(features) else np.zeros(0) for k in range(width)]
    model = AdditiveModel(edges, coarse, [np.zeros(len(e) + 1) for e in edges], [], [], float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return model
    at = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(edges)]
    total = np.full(len(labels), model.base)
    for _ in range(rounds):
        for k in range(width):
            p = 1 / (1 + np.exp(-total))
            size = len(edges[k]) + 1
            step = rate * _tree(np.bincount(at[k], labels - p, size), np.bincount(at[k], p * (1 - p), size), 3, smooth)
            model.tables[k] += step
            total += step[at[k]]

    at = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(coarse)]
    shape = [len(e) + 1 for e in coarse]
    p = 1 / (1 + np.exp(-total))

    def cells(i: int, j: int, p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell = at[i] * shape[j] + at[j]
        size = shape[i] * shape[j]
        return cell, np.bincount(cell, labels - p, size), np.bincount(cell, p * (1 - p), size) + smooth

    def gain(pair: tuple[int, int]) -> float:
        _, g, w = cells(*pair, p)
        return float((g * g / w).sum())

    model.pairs = sorted(combinations(range(width), 2), key=gain, reverse=True)[:pairs]
    flat = [np.zeros(shape[i] * shape[j]) for i, j in model.pairs]
    for _ in range(pair_rounds):
        for table, (i, j) in zip(flat, model.pairs):
            cell, g, w = cells(i, j, 1 / (1 + np.exp(-total)))
            step = rate * g / w
            table += step
            total += step[cell]
    model.pair_tables = [t.reshape(shape[i], shape[j]) for t, (i, j) in zip(flat, model.pairs)]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_features(batch.column(1))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values.reshape(-1)), len(FEATURES))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists.cast(pa.list_(pa.float32()))], ["doc_id", "features"])


def feature_table(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` of every text (null: empty), written once and read back."""
    path = new_work_path(docs.sparkSession, "text-features")
    schema = "doc_id bigint, features array<float>"
    (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
     .mapInArrow(_features, schema).write.parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def train_quality_model(features: DataFrame, labels: DataFrame, train: Column | None = None, label: str = "quality",
                        max_rows: int = 100_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, taken by the smallest hash of their id.

    ``train`` says which ids may be learnt from. An id with several labels counts by their mean,
    rounded; rows without a label or an id are left out.
    """
    marks = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    marks = (marks.where(train) if train is not None else marks).groupBy("doc_id").agg(
        F.round(F.avg(label)).alias("label"))
    rows = (features.dropDuplicates(["doc_id"]).join(marks, "doc_id").select("doc_id", "features", "label")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).toPandas())
    values = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)), np.float32)
    return fit_additive_model(values, rows["label"].to_numpy(np.float64))


def _scores(batches: Iterator[pa.RecordBatch], model: AdditiveModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], ["doc_id", "score"])


def score_features(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of every row of a feature table; the model is a few kilobytes."""
    return features.mapInArrow(partial(_scores, model=model), "doc_id bigint, score double")


def keep_quality(docs: DataFrame, model: AdditiveModel, threshold: float) -> DataFrame:
    """The documents (all columns) whose text scores at least ``threshold``."""
    names = docs.columns

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text")).fill_null("")
            yield batch.filter(pa.array(model.score(text_features(texts)) >= threshold))

    return docs.mapInArrow(chosen, docs.schema)
