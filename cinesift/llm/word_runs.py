"""Runs of repeated words: stretches that repeat a root several times, found by their Lyndon roots.

Every run repeats, under the order of its words or under the reverse order, a root that is the longest
Lyndon word at its place. The first phase of Baier's suffix sorter groups positions by these words, so
it gives their lengths under either order without sorting the suffixes. Each root that is followed by
itself is extended to both sides as long as words one root apart agree; that is the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "doc_id bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each position; ``ranks`` are whole numbers from 0 without gaps.

    Groups of positions are taken from the highest. A group's positions leave a linked list; the words
    that they begin are added to the word of the position left of them, whose group splits by how many
    it got. So each position's word reaches to the next one in the list when its group's turn comes.
    """
    n, count = len(ranks), max(ranks, default=-1) + 1
    group = list(ranks)
    members: list[list[int]] = [[] for _ in range(count)]
    for i, g in enumerate(ranks):
        members[g].append(i)
    below, above = list(range(-1, count - 1)), list(range(1, count + 1))
    above[-1:] = [-1] * bool(count)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    lengths = [0] * n
    g = count - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        members[g] = []
        for i in own:
            lengths[i] = after[i] - i
        got: dict[int, int] = {}
        for i in own:
            left, right = before[i], after[i]
            before[right] = left
            if left >= 0:
                after[left] = right
                got[left] = got.get(left, 0) + 1
        split: dict[tuple[int, int], list[int]] = {}
        for i, times in got.items():
            split.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(split, reverse=True):
            new, higher = len(members), above[old]
            members.append(split[times, old])
            for i in members[new]:
                group[i] = new
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher >= 0:
                below[higher] = new
        g = below[g]
    return lengths


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are equal."""
    done, size, most = 0, 32, min(len(a), len(b))
    while done < most:
        end = min(most, done + size)
        differ = np.flatnonzero(a[done:end] != b[done:end])
        if len(differ):
            return done + int(differ[0])
        done, size = end, 4 * size
    return most


def _in_part(ids: np.ndarray, repeats: int, least: int) -> set[tuple[int, int, int]]:
    found = set()
    ranks = np.unique(ids, return_inverse=True)[1]
    n = len(ids)
    for order in (ranks, ranks.max() - ranks):
        period = np.array(lyndon_lengths(order.tolist()))
        # The first root in a run has at least repeats - 1 periods before it, and the next root is as long.
        start = np.arange(n)
        start = start[start + (repeats - 1) * period <= n]
        second = start + period[start]
        start = start[(period[second] == period[start]) & (ids[second] == ids[start])]
        ends: dict[int, int] = {}
        for i, p in zip(start.tolist(), period[start].tolist()):
            if i < ends.get(p, 0):
                continue
            end = i + p + _agreeing(ids[i:], ids[i + p:])
            if end < i + 2 * p:
                continue
            first = i - _agreeing(ids[:i][::-1], ids[:i + p][::-1])
            ends[p] = end - p
            if end - first >= max(least, repeats * p):
                found.add((first, end - first, p))
    return found


def word_runs(ids: np.ndarray, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs with ``repeats`` (3 or more) periods and ``least`` words, in order.

    ``ids`` are whole numbers below their count, equal for equal words. Two neighbours inside a run
    occur together at least ``repeats - 1`` times, so the text is searched only where that holds.
    """
    if len(ids) < least:
        return []
    codes, at, counts = np.unique(ids[:-1] * np.int64(len(ids)) + ids[1:], return_inverse=True, return_counts=True)
    often = np.zeros(len(ids) + 1, np.int8)
    often[1:-1] = counts[at] >= repeats - 1
    borders = np.flatnonzero(np.diff(often))
    found = []
    for a, b in zip(borders[::2].tolist(), borders[1::2].tolist()):
        if b + 1 - a >= least:
            found += [(a + start, length, p) for start, length, p in _in_part(ids[a:b + 1], repeats, least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _find(batches: Iterator[pa.RecordBatch], repeats: int, least: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        runs, texts = [], []
        for text in batch.column(1).cast(pa.binary()):
            words = text.as_py().split()
            numbers: dict[bytes, int] = {}
            ids = np.fromiter(map(numbers.setdefault, words, range(len(words))), np.int64, len(words))
            own = word_runs(ids, repeats, least)
            runs.append([{"start": a, "length": n, "period": p} for a, n, p in own])
            if own:
                depth = np.zeros(len(words) + 1, np.int64)
                for a, n, p in own:
                    depth[a + p] += 1
                    depth[a + n] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])


def find_word_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """``doc_id, runs, collapsed``: runs of repeated words in every text, and the text with one root of each.

    Words are split at ASCII white space; case matters. A run is a stretch of at least ``least`` words
    and ``repeats`` times its smallest period that no neighbour extends. ``runs`` hold start (word
    number from 0), length and period, by start and period; ``collapsed`` joins by single spaces the
    words that no run holds after its first period. Null, empty and blank texts have no runs and an
    empty text. Repeated rows and rows without an id give a row each; other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(partial(_find, repeats=repeats, least=least), _SCHEMA))
