"""Alignment of two tokenizers: which tokens of each cover the same bytes of a text, and how often they meet.

Both token sequences of a text become rows with the byte where each token starts. An as-of merge, keyed
by text, finds for each token's start the other side's token that covers it. The two directions together
are all overlaps. Where tokens of both sides end at the same byte, a group of tokens ends that stands for
the same bytes on either side.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import new_work_path

#: Characters of texts that are aligned together, and pairs of ids whose counts are sent to the tasks at once.
CHARS_AT_ONCE = 250_000
PAIRS_AT_ONCE = 2_000_000
_SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "links array<bigint>, times array<int>")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class PieceSide:
    """A SentencePiece model that puts a space before each text, with the bytes of each of its ids."""

    def __init__(self, file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=file)
        self.tokens = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]
        self.sizes = np.array([len(t) for t in self.tokens])
        self.encode = partial(model.encode, num_threads=1)


class ByteSide:
    """A byte-level merge tokenizer, applied to a space and each text, with the bytes of each of its ids.

    Merges are looked up by the bytes that they give, which needs ids in the order of the merges. Texts
    with white space too long for the split pattern are encoded by the file's own library.
    """

    SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

    def __init__(self, file: str) -> None:
        from tiktoken import Encoding

        self.file, self.library = file, None
        with open(file, encoding="utf-8") as source:
            content = json.load(source)
        alphabet, vocabulary = byte_level_alphabet(), content["model"]["vocab"]
        merges = [m if isinstance(m, str) else " ".join(m) for m in content["model"]["merges"]]
        ids = [vocabulary[m.replace(" ", "")] for m in merges]
        if content["pre_tokenizer"]["type"] != "ByteLevel" or ids != sorted(ids):
            raise ValueError(f"{file} is no byte-level tokenizer with ids in the order of its merges")
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, w)): i for w, i in vocabulary.items() if w not in special}
        self.tokens = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, i in ranks.items():
            self.tokens[i] = token
        self.sizes = np.array([len(t) for t in self.tokens])
        self.model = Encoding(file, pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + text) for text in texts]

    def _encode(self, text: str) -> list[int]:
        try:
            return self.model.encode(text, disallowed_special=())
        except ValueError:
            if self.library is None:
                from tokenizers import Tokenizer

                self.library = Tokenizer.from_file(self.file)
                self.library.encode_special_tokens = True
            return self.library.encode(text, add_special_tokens=False).ids


Side = ByteSide | PieceSide


def _frame(ids: list[list[int]], side: Side, begins: np.ndarray, name: str) -> pd.DataFrame:
    """A row for each token: its text, the bytes where it starts and ends (over all texts), and its id."""
    counts = [len(x) for x in ids]
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(counts))
    ends = np.cumsum(side.sizes[flat])
    text = np.repeat(np.arange(len(ids)), counts)
    own = np.concatenate([[0], ends])[np.cumsum([0, *counts])[:-1]]
    ends += (begins - own)[text]
    return pd.DataFrame({"text": text, "start": ends - side.sizes[flat], "end": ends, name: flat})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """``text, a, b`` of all tokens that share a byte."""
    under = pd.merge_asof(a[["text", "start", "a"]], b[["text", "start", "b"]], on="start", by="text")
    over = pd.merge_asof(b[["text", "start", "b"]], a[["text", "start", "a"]].assign(same=a["start"]), on="start", by="text")
    return pd.concat([under[["text", "a", "b"]], over.loc[over["same"] != over["start"], ["text", "a", "b"]]])


class Aligner:
    """Aligns texts chunk by chunk; keeps what writing groups down needs."""

    def __init__(self, a: Side, b: Side) -> None:
        self.a, self.b = a, b
        numbers = [*map(str, range(max(len(a.tokens), len(b.tokens))))]
        # Each id as text, followed by what may come next.
        self.written = [n + mark for mark in (",", "|", ";", "") for n in numbers]
        self.stride = len(numbers)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], pd.DataFrame]:
        """Tokens of both sides, groups and links of each text; the groups as text; and all links."""
        ids = [self.a.encode(texts), self.b.encode(texts)]
        sizes = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            data = b" " + text.encode()
            if text and all(b"".join(map(side.tokens.__getitem__, own[i])) == data for side, own in zip((self.a, self.b), ids)):
                sizes[i] = len(data)
            else:
                ids[0][i] = ids[1][i] = []
        begins = np.cumsum(sizes) - sizes
        a, b = _frame(ids[0], self.a, begins, "a"), _frame(ids[1], self.b, begins, "b")
        links = overlaps(a, b)
        ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
        counts = np.stack([np.bincount(x, minlength=len(texts)) for x in
                           (a["text"], b["text"], np.searchsorted(begins + sizes, ends), links["text"])], axis=1)
        return counts, self._written_groups(a, b, ends, counts), links

    def _written_groups(self, a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray, counts: np.ndarray) -> list[str]:
        """Groups of each text as ``a1,a2|b1;a3|b2``: all tokens in a row, those of side a first in each group."""
        group_a, group_b = (np.searchsorted(ends, x["end"]) for x in (a, b))
        before_a = np.searchsorted(group_b, group_a)
        before_b = np.searchsorted(group_a, group_b, "right")
        out = np.zeros(len(a) + len(b), np.int64)
        last_a, last_b = np.isin(a["end"], ends), np.isin(b["end"], ends)
        out[np.arange(len(a)) + before_a] = a["a"] + np.where(last_a, self.stride, 0)
        out[np.arange(len(b)) + before_b] = b["b"] + np.where(last_b, 2 * self.stride, 0)
        until = np.cumsum(counts[:, 0] + counts[:, 1])
        full = until[counts[:, 0] > 0] - 1
        out[full] += self.stride
        pieces = list(map(self.written.__getitem__, out.tolist()))
        return ["".join(pieces[start:end]) for start, end in zip([0, *until.tolist()], until.tolist())]


def _align(batches: Iterator[pa.RecordBatch], file_a: str, file_b: str) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(ByteSide(file_a), PieceSide(file_b))
    n_b = len(aligner.b.tokens)
    for batch in batches:
        lengths = np.cumsum(batch.column(2).to_numpy())
        start = 0
        while start < batch.num_rows:
            done = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, done + CHARS_AT_ONCE)))
            counts, groups, links = aligner.align(batch.column(1).slice(start, end - start).to_pylist())
            span = len(aligner.a.tokens) * n_b
            codes, times = np.unique(links["text"].to_numpy() * span + links["a"].to_numpy() * n_b + links["b"].to_numpy(),
                                     return_counts=True)
            borders = pa.array(np.searchsorted(codes, np.arange(end - start + 1) * span).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), *(pa.array(counts[:, k]) for k in range(4)), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(borders, pa.array(codes % span)),
                 pa.ListArray.from_arrays(borders, pa.array(times.astype(np.int32)))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])
            start = end


def align_tokens(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Token groups and links of every text between a byte-level tokenizer (a) and a SentencePiece model (b).

    Both encode a space and the text, without special tokens. Returns ``doc_id``; the numbers of tokens,
    groups and links (pairs of tokens that share a byte); ``groups`` as ``a1,a2|b1;a3|b2,b3`` in order;
    and the distinct linked id pairs, as a * (size of vocabulary b) + b, with how many links have each.
    Null and empty texts, and texts that a side's tokens don't give back byte by byte, have no tokens.
    Repeated rows and rows without an id give a row each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.length(text).alias("chars"))
            .mapInArrow(partial(_align, file_a=file_a, file_b=file_b), _SCHEMA))


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair, n, best``: links of each id pair over all texts, and whether no pair with its b id has more."""
    pairs = (aligned.select(F.explode(F.arrays_zip("links", "times")).alias("x"))
             .groupBy(F.col("x.links").alias("pair")).agg(F.sum("x.times").alias("n")))
    path = new_work_path(aligned.sparkSession, "token-pairs")
    pairs.write.parquet(path)
    pairs = aligned.sparkSession.read.schema(pairs.schema).parquet(path)
    most = pairs.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("n").alias("most"))
    return (pairs.withColumn("b", F.col("pair") % size_b).join(most, "b")
            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def _looked_up(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    pairs, counts, best = shared.value
    for batch in batches:
        links, times = batch.column("links"), batch.column("times").flatten().to_numpy()
        codes, borders = links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
        at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
        times = np.where(pairs[at] == codes, times, 0)
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * best[at], times * counts[at])]
        own = [pa.array(np.diff(s[borders]), pa.int64()) for s in sums]
        rest = batch.drop_columns(["links", "times"])
        yield pa.RecordBatch.from_arrays([*rest.columns, *own], [*rest.schema.names, "n_best", "count_sum"])


def count_links(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """The aligned rows with ``n_best``, their links whose pair is best, and ``count_sum``, the counts of all links' pairs.

    Counts are sent to the tasks in slices of about PAIRS_AT_ONCE pairs; the rows' sums over slices are
    added up. ``aligned`` must be a stored table with a column ``row`` that differs in every row.
    """
    spark = aligned.sparkSession
    path = new_work_path(spark, "link-counts")
    slices = max(1, -(-pairs.count() // PAIRS_AT_ONCE))
    rest = aligned.drop("links", "times")
    schema = f"{', '.join(f'{name} {kind}' for name, kind in rest.dtypes)}, n_best bigint, count_sum bigint"
    for k in range(slices):
        own = pairs.where(F.col("pair") % slices == k).toPandas().sort_values("pair")
        # A last pair that no text has keeps the arrays from being empty.
        shared = spark.sparkContext.broadcast(tuple(
            np.append(own[name].to_numpy(kind), np.array([end], kind))
            for name, kind, end in (("pair", np.int64, 2**63 - 1), ("n", np.int64, 0), ("best", np.bool_, 0))))
        aligned.mapInArrow(partial(_looked_up, shared=shared), schema).write.mode("append").parquet(path)
        shared.destroy()
    found = spark.read.schema(schema).parquet(path)
    if slices > 1:
        found = found.groupBy(rest.columns).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.drop("row")
