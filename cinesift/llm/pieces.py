"""SentencePiece encoding and decoding by matching a vocabulary against a suffix array.

The distinct words of a batch are joined into one text and its suffixes are sorted. A binary search
finds the range of suffixes that begin with each piece, which gives every place where a piece fits.
These edges are laid out by the position where they end and relaxed from left to right: the last
piece of each prefix is the one edge whose piece may follow the last piece at its start.

Two pieces may follow each other if merging their joined characters gives them back. As merging
never crosses a border of its own result, a sequence whose neighbours may follow each other is the
result of merging the whole text, so the edges give exactly what the model's merge rule gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters of distinct words that are indexed together, of texts that are split together, and words remembered.
INDEXED_CHARS = 400_000
SPLIT_CHARS = 2_000_000
WORDS_HELD = 400_000
_LAST = np.int32(2**31 - 1)


@dataclass
class Vocabulary:
    """Pieces of a merge model as arrays; ids from ``size`` on stand for characters that only occur in pieces."""

    pieces: list[str]
    size: int
    byte_ids: list[int]
    codes: np.ndarray  # a row of code points for each searchable piece, in order, filled with 0
    lengths: np.ndarray
    ids: np.ndarray
    rank: np.ndarray  # when a piece is merged; -1 for single characters
    left: np.ndarray
    right: np.ndarray
    slots: np.ndarray  # hash table of the pairs that can be merged
    slot_rank: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = len(model)
        pieces = [model.id_to_piece(i) for i in range(size)]
        byte_ids = [i for i in range(size) if model.is_byte(i)]
        normal = [i for i in range(size)
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) for i in normal):
            raise ValueError("pieces that go on after a space are not supported")
        number = {pieces[i]: i for i in normal}
        for char in sorted({c for i in normal for c in pieces[i]} - number.keys()):
            number[char] = len(pieces)
            pieces.append(char)
        order = sorted((i for i in normal if len(pieces[i]) > 1), key=model.get_score, reverse=True)
        rank = np.full(len(pieces), -1, np.int32)
        rank[order] = np.arange(len(order))
        left, right = np.arange(len(pieces), dtype=np.int32), np.arange(len(pieces), dtype=np.int32)
        pairs, searchable = {}, [i for i in normal if len(pieces[i]) == 1]
        for i in order:
            for cut in range(1, len(pieces[i])):
                a, b = number.get(pieces[i][:cut]), number.get(pieces[i][cut:])
                if a is not None and b is not None:
                    pairs[a, b] = rank[i]
            parts = [number[c] for c in pieces[i]]
            while len(parts) > 1:
                found = [(number.get(pieces[a] + pieces[b]), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
                best = min(((rank[z], k, z) for z, k in found if z is not None), default=None)
                if best is None:
                    break
                _, k, z = best
                if len(parts) == 2:
                    left[i], right[i] = parts
                    searchable.append(i)
                parts[k:k + 2] = [z]
        searchable.sort(key=lambda i: pieces[i])
        longest = max(len(pieces[i]) for i in searchable)
        codes = np.array([[*map(ord, pieces[i]), *[0] * (longest - len(pieces[i]))] for i in searchable], np.int32)
        slots, slot_rank = _hashed(pairs)
        return cls(pieces, size, byte_ids, codes, np.array([len(pieces[i]) for i in searchable]),
                   np.array(searchable, np.int32), rank, left, right, slots, slot_rank)

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When the pair of neighbours ``a, b`` would be merged; never: the largest number."""
        keys = a.astype(np.int64) << 32 | b
        at = _slot(keys, len(self.slots))
        out = np.full(len(keys), _LAST)
        open_ = np.arange(len(keys))
        while len(open_):
            held = self.slots[at[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.slot_rank[at[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
            at[open_] = (at[open_] + 1) % len(self.slots)
        return out

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of piece ``a`` and then ``b`` gives back these two pieces.

        Merges are undone from the last: what stands left and right of the border at each moment
        must not have been merged before either of them went into its own next merge.
        """
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        a, b = a.copy(), b.copy()
        a_until, b_until = np.full(len(a), _LAST), np.full(len(a), _LAST)
        while len(open_):
            crossing = self.merge_rank(a, b)
            bad = (crossing < a_until) & (crossing <= b_until) & (crossing < _LAST)
            good[open_[bad]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~bad & ((ra >= 0) | (rb >= 0))
            open_, a, b, ra, rb, a_until, b_until = (x[go] for x in (open_, a, b, ra, rb, a_until, b_until))
            undo_a = ra > rb
            a_until, b_until = np.where(undo_a, ra, a_until), np.where(undo_a, b_until, rb)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % size


def _hashed(pairs: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray]:
    size = 4 * len(pairs) + 7
    slots, ranks = np.full(size, -1, np.int64), np.zeros(size, np.int32)
    keys = np.array([a << 32 | b for a, b in pairs], np.int64)
    for key, at, rank in zip(keys.tolist(), _slot(keys, size).tolist(), pairs.values()):
        while slots[at] >= 0:
            at = (at + 1) % size
        slots[at], ranks[at] = key, rank
    return slots, ranks


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes, sorted by their first ``depth`` values at least.

    As many neighbouring ranks as fit go into one 64-bit key, whose ranks go into the next one.
    """
    present = np.bincount(text) > 0
    rank, span = (np.cumsum(present) - 1)[text], 1
    while True:
        base = int(rank.max(initial=0)) + 2
        fit = max(2, min(-(-depth // span), int(63 // np.log2(base))))
        key = np.zeros(len(rank), np.int64)
        for k in range(fit):
            key *= base
            key[:max(0, len(rank) - k * span)] += rank[k * span:] + 1
        span *= fit
        if span >= depth:
            return np.argsort(key)
        rank = np.unique(key, return_inverse=True)[1]


def _ranges(text: np.ndarray, suffixes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) suffix that begins with each piece, by two binary searches over all pieces."""
    codes, lengths = vocabulary.codes, vocabulary.lengths
    out = []
    for after in (False, True):
        low, high = np.zeros(len(codes), np.int64), np.full(len(codes), len(suffixes))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            start = suffixes[middle]
            right = np.full(len(open_), after)  # a suffix that begins with the piece
            equal = np.arange(len(open_))
            for k in range(codes.shape[1]):
                equal = equal[lengths[open_[equal]] > k]
                if not len(equal):
                    break
                difference = text[start[equal] + k] - codes[open_[equal], k]
                right[equal[difference < 0]] = True
                right[equal[difference > 0]] = False
                equal = equal[difference == 0]
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        out.append(low)
    return out[0], out[1]


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in a row, and how many each has. Words are not empty."""
    longest = vocabulary.codes.shape[1]
    joined = "\0".join(words) + "\0" * (longest + 1)
    text = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.int32)
    sizes = np.array([len(w) for w in words])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    suffixes = suffix_array(text[:-longest], longest)
    first, last = _ranges(text, suffixes, vocabulary)
    counts = last - first
    which = np.repeat(np.arange(len(counts)), counts)
    starts = suffixes[np.arange(len(which)) + np.repeat(first - np.cumsum(counts) + counts, counts)]
    # Edges by the position where they end and by length: laying them out sorts them.
    edges = np.full((len(text) + 1, longest + 1), -1, np.int32)
    edges[starts + vocabulary.lengths[which], vocabulary.lengths[which]] = vocabulary.ids[which]

    piece, length = np.full(len(text) + 1, -1, np.int32), np.ones(len(text) + 1, np.int32)
    by_size = np.argsort(-sizes, kind="stable")
    live = np.searchsorted(-sizes[by_size], -np.arange(1, sizes.max() + 1), "right")
    for offset, count in enumerate(live.tolist(), 1):
        at = begins[by_size[:count]] + offset
        for size in range(min(offset, longest), 0, -1):
            own = edges[at, size]
            fits = own >= 0
            if not fits.any():
                continue
            before = piece[at[fits] - size]
            free = (before < 0) | (size == offset)
            free[~free] = vocabulary.may_follow(before[~free], own[fits][~free])
            done = np.flatnonzero(fits)[free]
            piece[at[done]], length[at[done]] = own[done], size
            at = np.delete(at, done)
            if not len(at):
                break
        # What is left are characters that no piece has; they stay -1 and become bytes.

    ends, steps = begins + sizes, []
    open_ = np.arange(len(words))
    while len(open_):
        at = ends[open_]
        unknown = piece[at] < 0
        steps.append((open_, np.where(unknown, -text[at - 1] - 1, piece[at])))
        ends[open_] = at - length[at]
        open_ = open_[ends[open_] > begins[open_]]
    counts = np.bincount(np.concatenate([w for w, _ in steps]), minlength=len(words))
    flat = np.zeros(counts.sum(), np.int32)
    until = np.cumsum(counts)
    for back, (word, ids) in enumerate(steps, 1):
        flat[until[word] - back] = ids
    return _with_bytes(flat, counts, vocabulary)


def _with_bytes(flat: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece (negative) by the ids of their UTF-8 bytes."""
    unknown = np.flatnonzero((flat < 0) | (flat >= vocabulary.size))
    if not len(unknown):
        return flat, counts
    chars = [chr(-i - 1) if i < 0 else vocabulary.pieces[i] for i in flat[unknown].tolist()]
    data = [[vocabulary.byte_ids[b] for b in c.encode("utf-8", "surrogatepass")] for c in chars]
    word = np.repeat(np.arange(len(counts)), counts)[unknown]
    counts = counts + np.bincount(word, [len(d) - 1 for d in data], len(counts)).astype(np.int64)
    size = np.ones(len(flat), np.int64)
    size[unknown] = [len(d) for d in data]
    out = np.repeat(flat, size)
    at = (np.cumsum(size) - size)[unknown]
    for start, own in zip(at.tolist(), data):
        out[start:start + len(own)] = own
    return out, counts


_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Encoder:
    """Encodes texts and remembers the words it has met, up to :data:`WORDS_HELD`."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, counts, held, size = [self.ids], [], [], 0
        for k, word in enumerate(words, 1):
            held.append(word)
            size += len(word) + 1
            if size >= INDEXED_CHARS or k == len(words):
                own, count = encode_words(held, self.vocabulary)
                ids.append(own)
                counts.append(count)
                held, size = [], 0
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(ids)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many each has."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > WORDS_HELD:
            self._forget()
        # By length, the positions that are relaxed together lie close together.
        if fresh := sorted(set().union(*split).difference(self.known), key=len, reverse=True):
            self._learn(fresh)
        words = np.array(list(map(self.known.__getitem__, chain.from_iterable(split))), np.int64)
        sizes = self.ends[words + 1] - self.ends[words]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ends[words] - ends + sizes, sizes)]
        borders = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])]
        return ids, np.diff(borders)


def decode_pieces(ids: list[int], vocabulary: Vocabulary) -> str:
    """Text of a sequence of piece ids: bytes are joined, space marks become spaces, the first one goes."""
    low, high = vocabulary.byte_ids[0], vocabulary.byte_ids[-1]
    if min(ids, default=high + 1) > high:
        text = "".join(map(vocabulary.pieces.__getitem__, ids))
    else:
        data = b"".join(bytes([i - low]) if low <= i <= high else vocabulary.pieces[i].encode("utf-8", "surrogatepass")
                        for i in ids)
        text = data.decode("utf-8", "replace")
    return text.replace(SPACE, " ").removeprefix(" ")


_SCHEMA = "doc_id bigint, n_pieces bigint, pieces array<int>, restored boolean"


def _encode(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    encoder = Encoder(vocabulary)
    for batch in batches:
        start = 0
        lengths = np.cumsum(batch.column(2).to_numpy())
        while start < batch.num_rows:
            done = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, done + SPLIT_CHARS)))
            texts = batch.column(1).slice(start, end - start).to_pylist()
            ids, counts = encoder.encode(texts)
            borders = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            restored = [decode_pieces(ids[a:b].tolist(), vocabulary) == t.replace(SPACE, " ")
                        for a, b, t in zip(borders, borders[1:], texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(borders), pa.array(ids, pa.int32())), pa.array(restored)],
                ["doc_id", "n_pieces", "pieces", "restored"])
            start = end


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_pieces, pieces, restored``: piece ids of every text, and whether they decode to it.

    ``model_file`` is a SentencePiece model of the merge (BPE) type with byte fallback and without
    text normalisation. Null and empty texts have no pieces. The mark that stands for a space counts
    as a space. Repeated rows give a row each; other columns are ignored.
    """
    vocabulary = Vocabulary.load(model_file)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary, whatever the data's size
    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.length(text).alias("chars"))
            .mapInArrow(partial(_encode, shared=shared), _SCHEMA))
