"""Near duplicates: an exact Jaccard join of word shingles by prefixes of tokens and token pairs.

Texts with the same shingles form a class, and only classes are compared. Shingles of more than a few
texts, such as those of shared passages, are frequent. A class is indexed by the first of its rare
shingles in hash order: two classes at or above the threshold share one of them. A class with too few
rare shingles is also indexed by each pair of frequent shingles that are neighbours in hash order; as
the few differences of two similar sets can't part all neighbours, they share a pair.

Members of an index list are first compared with its first member, the one with the fewest rare shingles
and so the likeliest original of edited copies. This joins groups of copies and leaves most lists with one
component. Of the others, short lists have all members of different
components compared, long ones go on with their next member. Bitmaps of both sets rule out most pairs,
such as texts that only share a passage, as soon as they meet. Candidates whose shared entries leave
room for enough overlap are verified on their whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.llm.words import mixed, shingles, words_of
from cinesift.session import new_work_path

#: The threshold as a fraction, so that it is checked in whole numbers.
PART, WHOLE = 75, 100
#: A shingle is frequent if more than this many texts have it; doubled until at most MOST_FREQUENT shingles are.
FREQUENT, MOST_FREQUENT = 8, 4_000_000
#: Only hashes in this part of their range can be frequent, so that large groups of copies keep rare shingles.
COUNTED_PART = 0.7
COUNTED_END = np.uint64(int(COUNTED_PART * 2**64))
#: Shingles that are sorted together before they are counted, and the most that these add to a shingle's count.
COUNTED, MOST_COUNTED = 500_000, 64
#: Shingles are counted by the leading bytes of their hash.
NAME_BYTES = 6
#: Members of an index list up to which all are compared with each other, and its growth for each further pass.
SHORT, LONGER = 2000, 16
#: Shingles of whole sets that are handed over together.
SENT = 300_000
#: Rows of ids up to which a filter on the texts is broadcast; beyond, the texts are shuffled.
BROADCAST_ROWS = 2_000_000
#: 64-bit parts of a set's bitmap, in which each shingle turns over one bit.
BITMAP_PARTS = 16
#: Shingles of two sets that may look equal, or merge, by half of their hash: at least so many, and so many times what
#: is expected of sets of their sizes.
MATCHES_BY_CHANCE = 4


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Place of each text, its sorted distinct shingles and a 64-bit key of that set."""
    for part in words_of(texts):
        hashes, bounds = shingles(part, width)
        for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            own = np.sort(hashes[a:b])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own
            key = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
            yield part.first_text + i, own, key


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        described = [(len(own), key, bitmap(own)) for _, own, key in _sets(batch.column(1), width)]
        sizes, keys, bitmaps = zip(*described) if described else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                          pa.array(bitmaps, pa.list_(pa.int64()))], ["doc_id", "n", "key", "bitmap"])


def bitmap(own: np.ndarray) -> np.ndarray:
    """The bits that an odd number of the set's shingles fall on: sets that differ in d shingles differ in at most d bits."""
    bits = np.bincount((own % np.uint64(64 * BITMAP_PARTS)).astype(np.int64), minlength=64 * BITMAP_PARTS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _can_link() -> Column:
    """Whether the sets of a pair (a, b) can be linked, as far as their sizes and bitmaps tell.

    Linked sets of n and m shingles differ in at most (n + m) * (WHOLE - PART) / (WHOLE + PART).
    """
    differ = " + ".join(f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])" for i in range(BITMAP_PARTS))
    most = f"(n_a + n_b) * {WHOLE - PART}"
    return F.expr(f"abs(n_a - n_b) * {WHOLE + PART} <= {most} and ({differ}) * {WHOLE + PART} <= {most}")


def _names(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - 8 * NAME_BYTES)


def _blocks(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Names of the shingles of distinct texts, in blocks by their leading bits."""
    held, size, seen = [], 0, set()

    def blocks() -> pa.RecordBatch:
        names = np.concatenate([*held, np.zeros(0, np.uint64)])
        names, counts = np.unique(_names(names[names < COUNTED_END]), return_counts=True)
        names = np.repeat(names, np.minimum(counts, MOST_COUNTED))
        block, starts = np.unique(names >> np.uint64(8 * NAME_BYTES - bits), return_index=True)
        data = np.ascontiguousarray(names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES])
        offsets = np.append(starts, len(names)).astype(np.int32) * NAME_BYTES
        packed = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), packed], ["block", "names"])

    for batch in batches:
        for _, own, key in _sets(batch.column(0), width):
            if key not in seen:
                seen.add(key)
                held.append(own)
                size += len(own)
            if size > COUNTED:
                yield blocks()
                held, size, seen = [], 0, set()
    yield blocks()


def _repeated(blocks: pa.Table) -> pa.Table:
    data = np.frombuffer(b"".join(blocks.column("names").to_pylist()), np.uint8).reshape(-1, NAME_BYTES)
    names = np.zeros((len(data), 8), np.uint8)
    names[:, :NAME_BYTES] = data
    names, counts = np.unique(names.view("<u8").ravel(), return_counts=True)
    often = counts > FREQUENT
    return pa.table({"name": names[often].astype(np.int64), "n": counts[often].astype(np.int64)})


def frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Sorted names of the frequent shingles, at most MOST_FREQUENT."""
    bits = min(16, max(4, (texts.count() // 100).bit_length()))
    counts = _written(texts.select("text").mapInArrow(partial(_blocks, width=width, bits=bits), "block int, names binary")
                      .groupBy("block").applyInArrow(_repeated, "name bigint, n bigint"), "frequent-shingles")
    least = FREQUENT
    while counts.where(F.col("n") > least).count() > MOST_FREQUENT:
        least *= 2
    return np.sort(counts.where(F.col("n") > least).toPandas()["name"].to_numpy(np.int64).view(np.uint64))


def index_entries(own: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, bool]:
    """Index entries of a set: enough rare shingles, or (True) all of them and the pairs of frequent neighbours."""
    needed = len(own) - -(-len(own) * PART // WHOLE) + 1
    singles = own[rare]
    if len(singles) >= needed:
        return singles[:needed], False
    often = own[~rare]
    return np.concatenate([singles, mixed(often[:-1] * np.uint64(3) + mixed(often[1:]))]), True


def _index(batches: Iterator[pa.RecordBatch], width: int, frequent) -> Iterator[pa.RecordBatch]:
    often, seen = frequent.value, set()
    for batch in batches:
        entries, keys, own_parts = [], [], []
        for _, own, key in _sets(batch.column(0), width):
            if key in seen or not len(own):
                continue
            seen.add(key)
            names = _names(own)
            at = np.minimum(np.searchsorted(often, names), len(often) - 1)
            rare = often[at] != names
            entries.append(index_entries(own, rare))
            keys.append(key)
            own_parts.append(np.count_nonzero(rare[:np.searchsorted(own, COUNTED_END)]) / len(own))
            if len(entries) == 1000:
                yield _entry_rows(entries, keys, own_parts)
                entries, keys, own_parts = [], [], []
        if keys:
            yield _entry_rows(entries, keys, own_parts)


def _entry_rows(entries: list[tuple[np.ndarray, bool]], keys: list[int], own_parts: list[float]) -> pa.RecordBatch:
    sizes = [len(e) for e, _ in entries]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([e for e, _ in entries]).view(np.int64)), pa.array(np.repeat(np.array(keys, np.int64), sizes)),
         pa.array(np.repeat([paired for _, paired in entries], sizes)), pa.array(np.repeat(np.array(own_parts, np.float32), sizes))],
        ["entry", "key", "paired", "own_part"])


def _whole_sets(batches: Iterator[pa.RecordBatch], width: int, halves: bool) -> Iterator[pa.RecordBatch]:
    def rows(keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))],
                                          ["key", "shingles"])

    for batch in batches:
        keys, sets, size = [], [], 0
        for _, own, key in _sets(batch.column(0), width):
            keys.append(key)
            sets.append(own.view(np.int32)[::2] if halves else own.view(np.int64))
            size += len(own)
            if size > SENT:
                yield rows(keys, sets)
                keys, sets, size = [], [], 0
        if keys:
            yield rows(keys, sets)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``key, label``: the smallest key of each component, for all keys of ``links`` (a, b).

    Each pass takes the smallest label among neighbours and then the label of that label, so the
    passes grow with the logarithm of a component's width.
    """
    both = _written(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = _written(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("key")).groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, F.col("key") == F.col("a")).select("key", "label", F.least("label", "near").alias("near"))
        tops = labels.select(F.col("key").alias("near"), F.col("label").alias("top"))
        after = _written(lower.join(tops, "near", "left").select(
            "key", F.coalesce(F.least("near", "top"), "near").alias("label"), F.col("label").alias("was")), "labels")
        labels = after.select("key", "label")
        if after.where("label != was").isEmpty():
            return labels


def _between_components(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends lie in different components, with the labels of these."""
    return (pairs.join(labels.toDF("a", "label_a"), "a", "left").join(labels.toDF("b", "label_b"), "b", "left")
            .select("a", "b", F.coalesce("label_a", "a").alias("label_a"), F.coalesce("label_b", "b").alias("label_b"))
            .where("label_a != label_b"))


def merged_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``key, label`` after more links, which only components that they join are walked for."""
    joins = _written(_between_components(links, labels).select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
                     .distinct(), "links")
    if joins.isEmpty():
        return labels
    lower = connected(joins)
    moved = labels.join(lower.toDF("label", "lower"), "label", "left").select("key", F.coalesce("lower", "label").alias("label"))
    return _written(moved.union(lower.join(labels, "key", "left_anti")), "labels")


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by a Jaccard similarity of 0.75 or more.

    Words are split at ASCII white space, A to Z in lower case. A text with fewer than ``width`` words
    has one shingle; one without words has none and links with nothing, so its component is itself.
    ``component_id`` is the smallest id that links reach. Rows without an id take part like others,
    but don't name a component (null if no row of it has an id). Repeated rows give a row each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    rows = _written(texts.mapInArrow(partial(_describe, width=width), "doc_id bigint, n bigint, key bigint, bitmap array<bigint>"),
                    "shingle-sets")
    classes = rows.where("n > 0").groupBy("key").agg(F.first("n").alias("n"), F.min("doc_id").alias("least_id"))
    # The last name stands for no shingle and keeps the table from being empty.
    frequent = spark.sparkContext.broadcast(np.append(frequent_shingles(texts, width), np.uint64(2**64 - 1)))

    entries = texts.select("text").mapInArrow(partial(_index, width=width, frequent=frequent), "entry bigint, key bigint, paired boolean, own_part float")
    by_entry = Window.partitionBy("entry")
    lists = _written(entries.withColumn("first", F.min("key").over(by_entry)).withColumn("last", F.max("key").over(by_entry))
                     .where("first < last").select("entry", "key", "paired", "own_part", F.col("key").alias("label")).distinct(), "index-lists")

    sets = rows.where("n > 0").select("key", "n", "bitmap").dropDuplicates(["key"])
    labels, limit = spark.createDataFrame([], "key bigint, label bigint"), 1
    while True:
        sized = (lists.join(lists.groupBy("entry").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("own_part", "key", "label")).alias("x")), "entry")
                 .select("*", F.col("x.key").alias("first"), F.col("x.label").alias("first_label")).drop("x"))
        short = sized.where(F.col("size") <= limit).select("entry", "key", "paired", "label").join(sets, "key")
        long = sized.where(F.col("size") > limit)
        limit = max(SHORT, limit * LONGER)
        met = (short.toDF("a", "entry", "paired_a", "label_a", "n_a", "bitmap_a")
               .join(short.toDF("b", "entry", "paired_b", "label_b", "n_b", "bitmap_b"), "entry")
               .where("a < b and label_a != label_b").where(_can_link())
               .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("shared"), F.max(F.expr("paired_a or paired_b")).alias("paired")))
        unseen = long.groupBy("key").agg(F.count(F.lit(1)).alias("unseen"))
        met = met.join(unseen.toDF("a", "unseen_a"), "a", "left").join(unseen.toDF("b", "unseen_b"), "b", "left").na.fill(0)
        # Entries that were not shared bound the overlap, if both sets have only single shingles in the index.
        room = F.greatest(*(F.ceil(F.col(c) * PART / WHOLE) for c in ("n_a", "n_b"))) - 1 + F.col("shared") + F.least("unseen_a", "unseen_b")
        likely = met.where(F.col("paired") | (room * (PART + WHOLE) >= (F.col("n_a") + F.col("n_b")) * PART))
        starred = (long.where("label != first_label").groupBy(F.col("first").alias("a"), F.col("key").alias("b"))
                   .agg(F.count(F.lit(1)).alias("shared")))
        starred = starred.join(sets.toDF("a", "n_a", "bitmap_a"), "a").join(sets.toDF("b", "n_b", "bitmap_b"), "b").where(_can_link())
        pairs = _written(likely.select("a", "b", "shared").union(starred.select("a", "b", "shared")), "candidates")
        # The likeliest partner of each first: once these are linked, few pairs lie in different components.
        best = _written(pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b"), "candidates")
        if not best.isEmpty():
            labels = merged_components(labels, _verified(texts, rows, best, width))
            others = _written(_between_components(pairs.join(best, ["a", "b"], "left_anti"), labels)
                              .select("a", "b").distinct(), "candidates")
            if not others.isEmpty():
                labels = merged_components(labels, _verified(texts, rows, others, width))
        # Short lists are done. Long ones go on without their first member while they hold several components.
        left = (long.where("key != first").drop("label").join(labels, "key", "left")
                .withColumn("label", F.coalesce("label", "key")))
        open_lists = left.groupBy("entry").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
        lists = _written(left.join(open_lists, "entry", "left_semi").select("entry", "key", "paired", "own_part", "label"), "index-lists")
        if lists.isEmpty():
            break

    named = classes.join(labels, "key", "left").select("key", "least_id", F.coalesce("label", "key").alias("label"))
    least = named.groupBy("label").agg(F.min("least_id").alias("component_id"))
    of_class = named.join(least, "label").select("key", "component_id")
    return (rows.join(of_class, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one(docs: DataFrame, components: DataFrame) -> DataFrame:
    """The documents (all columns) without those that another one of their component stands for.

    Of rows that are equal in id and text one stays. Rows without an id stay.
    """
    ids = (components.where("doc_id is not null").groupBy("doc_id")
           .agg(F.max(F.expr("doc_id = component_id")).alias("stays"), F.count(F.lit(1)).alias("n")))
    ids = _written(ids.where("not stays or n > 1"), "duplicate-ids")

    def only(condition: str, how: str) -> DataFrame:
        chosen = ids.where(condition).select("doc_id")
        return docs.join(_small(chosen), "doc_id", how).select(docs.columns)

    if ids.where("stays").isEmpty():
        return only("true", "left_anti")
    return only("true", "left_anti").union(only("stays", "left_semi").dropDuplicates(["doc_id", "text"]))


def _verified(texts: DataFrame, rows: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) of classes whose whole shingle sets reach the threshold.

    Sets are first compared by half of each hash, which halves what is shuffled. Where chance matches
    of these halves could decide, the whole hashes do.
    """
    links, unsure = by_half_hashes(_written(_overlaps(texts, rows, pairs, width, True), "overlaps"))
    if not unsure.isEmpty():
        links = links.union(_overlaps(texts, rows, unsure, width, False).where(_reached("0")).select("a", "b"))
    return _written(links, "links")


def by_half_hashes(near: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs that reach the threshold whatever chance matches there are, and those that these could decide."""
    by_chance = f"{MATCHES_BY_CHANCE} * (1 + double(n_a) * n_b / {2**32})"
    sure = _reached(by_chance)
    return near.where(sure).select("a", "b"), near.where(_reached(f"-{by_chance}") & ~sure).select("a", "b")


def _reached(fewer: str) -> Column:
    """Whether sets reach the threshold if they share so many shingles fewer."""
    return F.expr(f"(both - ({fewer})) * {WHOLE} >= (n_a + n_b - both + ({fewer})) * {PART}")


def _overlaps(texts: DataFrame, rows: DataFrame, pairs: DataFrame, width: int, halves: bool) -> DataFrame:
    """``a, b, n_a, n_b, both``: sizes of each pair's sets and of what they share."""
    def sets(side: str) -> DataFrame:
        ids = _written(rows.join(pairs.select(F.col(side).alias("key")).distinct(), "key").groupBy("key")
                       .agg(F.min("doc_id").alias("id")).select("id").distinct(), "candidate-ids")
        return (texts.join(_small(ids), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
                .mapInArrow(partial(_whole_sets, width=width, halves=halves),
                            f"{side} bigint, shingles_{side} array<{'int' if halves else 'bigint'}>"))

    return (sets("a").join(_small(pairs), "a").join(sets("b"), "b")
            .select("a", "b", F.size("shingles_a").alias("n_a"), F.size("shingles_b").alias("n_b"),
                    F.size(F.array_intersect("shingles_a", "shingles_b")).alias("both")).distinct())


def _small(df: DataFrame) -> DataFrame:
    """The table of ids or pairs, broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
