"""Document fingerprints from prefix polynomial hashes.

A text of n code points gets arrays of modular prefix hashes. From them the hash of any span is one
subtraction and one product, so span equality takes constant time, the longest common extension of
two positions takes a binary search, and the hashes of all windows of a fixed width come from a few
vectorised steps. A fingerprint is the hash of the whole text followed by the smallest window hash
of each of 128 buckets, one byte each; the share of equal bytes estimates how much two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.session import new_work_path

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
WINDOW = 24
BUCKETS = 128


class _Powers:
    """Powers of each base and of its inverse modulo its prime, extended as longer texts arrive."""

    def __init__(self) -> None:
        self.up = [np.ones(1, np.int64) for _ in PRIMES]
        self.down = [np.ones(1, np.int64) for _ in PRIMES]

    def reach(self, n: int) -> None:
        for table, bases in ((self.up, BASES), (self.down, [pow(b, -1, p) for b, p in zip(BASES, PRIMES)])):
            for k, (base, prime) in enumerate(zip(bases, PRIMES)):
                while len(table[k]) <= n:
                    table[k] = np.concatenate([table[k], table[k] * pow(base, len(table[k]), prime) % prime])


_POWERS = _Powers()


class PrefixHashes:
    """Prefix hashes of one text: constant-time span hashes and logarithmic common extensions."""

    def __init__(self, prefixes: list[np.ndarray]) -> None:
        self.prefixes = prefixes
        self.size = len(prefixes[0]) - 1

    @classmethod
    def of(cls, text: str) -> PrefixHashes:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        _POWERS.reach(len(codes))
        prefixes = []
        for up, prime in zip(_POWERS.up, PRIMES):
            sums = np.zeros(len(codes) + 1, np.int64)
            np.cumsum(codes * up[:len(codes)] % prime, out=sums[1:])
            prefixes.append(sums % prime)
        return cls(prefixes)

    def spliced(self, keep: int, other: PrefixHashes, take: int) -> PrefixHashes:
        """Prefix hashes of this text's first ``keep`` code points followed by ``take`` of another's."""
        _POWERS.reach(keep + take)
        return PrefixHashes([np.concatenate([own[:keep + 1], (own[keep] + more[1:take + 1] * up[keep]) % prime])
                             for own, more, up, prime in zip(self.prefixes, other.prefixes, _POWERS.up, PRIMES)])

    def span(self, start: int, end: int) -> int:
        """Hash of the code points from ``start`` up to ``end``; equal spans have equal hashes."""
        a, b = (int((int(s[end]) - int(s[start])) * int(down[start]) % prime)
                for s, down, prime in zip(self.prefixes, _POWERS.down, PRIMES))
        return a << 31 | b

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common run from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of ``width`` code points; a shorter text is one window."""
        width = min(width, self.size)
        count = self.size - width + 1
        a, b = ((s[width:] - s[:count]) % prime * down[:count] % prime
                for s, down, prime in zip(self.prefixes, _POWERS.down, PRIMES))
        return a << 31 | b

    def fingerprint(self) -> str:
        """Hash of the whole text, then the low byte of each bucket's smallest window hash (0: none)."""
        least = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
        if self.size:
            mixed = self.windows(WINDOW).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            np.minimum.at(least, (mixed >> np.uint64(57)).astype(np.intp), mixed << np.uint64(7))
        marks = (least >> np.uint64(7)) % np.uint64(255) + np.uint64(1)
        marks[least == np.iinfo(np.uint64).max] = 0
        return f"{self.span(0, self.size):016x}" + marks.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of windows that two fingerprinted texts have in common, 0 to 1; two empty texts: 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[16:]), np.uint8) for f in (a, b))
    used = (x != 0) | (y != 0)
    return float(((x == y) & used).sum() / max(1, used.sum()))


SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, shared_start bigint")
_PARTS = SCHEMA + ", part int, head string, tail string"


def _row(doc_id, text: str, own: PrefixHashes, mark: str, following: str, its: PrefixHashes, its_mark: str) -> dict:
    cut = len(text) // 3
    keep, take = len(text) - cut, min(cut, len(following))
    edited = own.spliced(keep, its, take)
    edited_mark = edited.fingerprint() if cut else mark
    content = text[:keep] + following[:take]
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(content.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": mark, "edited_fingerprint": edited_mark, "near_edited": likeness(mark, edited_mark),
            "near_next": likeness(mark, its_mark), "shared_start": own.common_extension(0, edited, 0)}


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(*names: str) -> pa.Schema:
    types = {"doc_id": pa.int64(), "n_chars": pa.int64(), "shared_start": pa.int64(), "near_edited": pa.float64(),
             "near_next": pa.float64(), "part": pa.int32()}
    return pa.schema([(n, types.get(n, pa.string())) for n in names])


_COLUMNS = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
            "shared_start")


def _fingerprint_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document against the one after it; the last waits for the next partition."""
    def rows():
        last = None
        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own = PrefixHashes.of(text)
                mark = own.fingerprint()
                if last:
                    yield _row(*last, text, own, mark)
                else:
                    yield {"part": part, "head": text}
                last = (doc_id, text, own, mark)
        if last:
            yield {"doc_id": last[0], "part": part, "tail": last[1]}

    return _batches(rows(), _arrow(*_COLUMNS, "part", "head", "tail"))


def _fingerprint_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for doc_id, text, following in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own, its = PrefixHashes.of(text), PrefixHashes.of(following)
                yield _row(doc_id, text, own, own.fingerprint(), following, its, its.fingerprint())

    return _batches(rows(), _arrow(*_COLUMNS))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, whose last third comes from the next document.

    Documents follow each other by descending ``doc_id`` (nulls last, equal ids by text), and the
    first follows the last. ``shared_start`` is the length of the start that a text and its edited
    form share. A null text counts as empty; repeated rows give a row each; an empty table gives
    none; other columns are ignored.

    The texts are shuffled once, into ranges of ids. Only the first and last text of each range are
    written for the second step, which closes the gaps between neighbouring ranges.
    """
    spark = docs.sparkSession
    order = (F.col("doc_id").desc_nulls_last(), F.col("text"))
    ranged = (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
              .repartitionByRange(F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
              .sortWithinPartitions(F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), *order[1:])
              .select("doc_id", "text", F.spark_partition_id().alias("part")))
    path = new_work_path(spark, "fingerprints")
    ranged.mapInArrow(_fingerprint_partition, _PARTS).write.parquet(path)
    done = spark.read.schema(_PARTS).parquet(path)
    heads = done.where("head is not null").select("part", F.col("head").alias("following"))
    # one row for each partition: numbering them in one task is bounded by the partition count
    ends = heads.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")),
                                           F.min("part").over(Window.partitionBy())).alias("after"))
    open_rows = (done.where("tail is not null").select("doc_id", "tail", "part").join(ends, "part")
                 .join(heads.withColumnRenamed("part", "after"), "after").select("doc_id", "tail", "following"))
    return (done.where("n_chars is not null").select(*_COLUMNS)
            .unionByName(open_rows.mapInArrow(_fingerprint_pairs, SCHEMA)))
