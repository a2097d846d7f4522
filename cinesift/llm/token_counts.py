"""Token counts through a digest cache: only texts that no earlier run has counted are encoded.

The cache is a Parquet table of (tokenizer, digest, n_tokens), in folders by tokenizer. Its keys are
digests of the normalised text and of the tokenizer file with the library's version, so a changed
tokenizer never meets old counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words whose counts a worker remembers, and texts that it splits at once.
WORDS_HELD = 400_000
TEXTS_AT_ONCE = 200


def _load(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _count(batches: Iterator[pa.RecordBatch], definition: Broadcast, by_word: bool) -> Iterator[pa.RecordBatch]:
    tokenizer = _load(definition.value)
    known: dict[str, int] = {}

    def lengths(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    for batch in batches:
        counts: list[int] = []
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            texts = batch.column(1).slice(start, TEXTS_AT_ONCE).to_pylist()
            if not by_word:
                counts += lengths(texts)
                continue
            split = [t.replace("\n", " ").split(" ") for t in texts]
            fresh = list(set().union(*split).difference(known))
            known.update(zip(fresh, lengths(fresh)))
            counts += [sum(map(known.__getitem__, words)) for words in split]
            if len(known) > WORDS_HELD:
                known.clear()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, by_word: bool = False,
                 limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every text, as the tokenizers library counts them.

    ``cache`` is a folder on storage that all executors share; it is made if it is missing and gets
    the counts of texts that it lacks. ``by_word`` is for tokenizers that drop white space before
    they encode: words are then encoded once each instead of once per occurrence, and texts that
    differ in runs of spaces only share a cache entry.

    Null texts count as empty (0 tokens). Repeated rows give a row each. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    import tokenizers

    version = hashlib.sha256(f"{tokenizers.__version__}\n{by_word}\n{definition}".encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)  # one vocabulary file, whatever the data's size

    text: Column = F.coalesce("text", F.lit(""))
    content = F.trim(F.regexp_replace(text, "[ \\n]+", " ")) if by_word else text
    texts = docs.select(F.col("doc_id").cast("bigint"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                        content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))

    schema = "digest binary, n_tokens bigint, tokenizer string"
    spark.createDataFrame([], schema).write.partitionBy("tokenizer").mode("ignore").parquet(cache)
    def stored() -> DataFrame:
        return (spark.read.schema(schema).parquet(cache).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    misses = texts.select("digest", "content").dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")
    (misses.mapInArrow(partial(_count, definition=shared, by_word=by_word), "digest binary, n_tokens bigint")
     .withColumn("tokenizer", F.lit(version)).write.partitionBy("tokenizer").mode("append").parquet(cache))
    return (texts.select("doc_id", "n_bytes", "digest").join(stored(), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
