"""Alignment of two tokenizers against a walk along both token sequences."""

import os
from collections import Counter

from pyspark.sql import functions as F

from cinesift.llm import alignment

TEXTS = ["Hello wörld, it's fine.", "", None, "  two  spaces\n\ttab ", "a ▁ b", "<|endoftext|> <s> </s>", "日本語 🙂 emoji" * 3,
         "same words same words", "same words same words", "\x00 and \x7f", "x" * 3000]


def _walk(a, b):
    """Links and groups of two lists of (id, bytes) for the same text."""
    links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, len(a[0][1]), len(b[0][1])
    groups[-1][0].append(a[0][0])
    groups[-1][1].append(b[0][0])
    while True:
        links.append((a[i][0], b[j][0]))
        go_a, go_b = end_a <= end_b, end_b <= end_a
        if go_a and go_b:
            if i + 1 == len(a):
                return links, ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
            groups.append(([], []))
        if go_a:
            i += 1
            end_a += len(a[i][1])
            groups[-1][0].append(a[i][0])
        if go_b:
            j += 1
            end_b += len(b[j][1])
            groups[-1][1].append(b[j][0])


def test_alignment_equals_a_walk_along_both_sequences(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    file_a, file_b = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a, b = alignment.ByteSide(file_a), alignment.PieceSide(file_b)
    want, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        ids = [side.encode([text])[0] if text else [] for side in (a, b)]
        tokens = [[(k, side.tokens[k]) for k in own] for side, own in zip((a, b), ids)]
        if text and all(b"".join(t for _, t in own) == b" " + text.encode() for own in tokens):
            links, groups = _walk(*tokens)
            counts.update(links)
            want[i] = (len(ids[0]), len(ids[1]), groups.count(";") + 1, links, groups)
        else:
            want[i] = (0, 0, 0, [], "")
    assert [i for i in want if not want[i][0]] == [1, 2, 4]  # the mark for a space comes back as a space

    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, links int").repartition(3)
    aligned = alignment.align_tokens(docs, file_a, file_b).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pairs = alignment.pair_counts(aligned, len(b.tokens))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    for at_once in (1_000_000, 20):
        monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
        for r in alignment.count_links(aligned, pairs).collect():
            n_a, n_b, n_groups, links, groups = want[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, n_groups, len(links), groups)
            assert r.n_best == sum(counts[x] == best[x[1]] for x in links) and r.count_sum == sum(counts[x] for x in links)


def test_byte_level_ids_equal_the_library():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    library.encode_special_tokens = True
    texts = [t for t in TEXTS if t] + ["we'll 'tis 12345 a\u00a0b\u3000 c  ", "it's " + " " * 2_000_000 + "x", "\n" * 5]
    assert alignment.ByteSide(file).encode(texts) == [library.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_empty_tables(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    aligned = alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    assert alignment.count_links(aligned, alignment.pair_counts(aligned, 32000)).count() == 0
