"""Whole-table queries of the corpus operators: each reads its table under ``root`` and digests the result."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import (alignment, fingerprints, html_text, line_rules, mixing, near_duplicates, personal_data, pieces,
                          quality, secrets, token_counts, toxicity, word_runs)
from cinesift.session import new_work_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _with_spans(docs: DataFrame, spans: Column, kinds: Sequence[str]) -> DataFrame:
    """Counts of the always reported kinds, a digest of their spans, and all spans as text."""
    base = F.filter("found", lambda x: x["kind"].isin(*kinds))
    found_kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, k))).cast("bigint").alias(f"n_{k}") for k in kinds]
    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of its edited form, with their likeness."""
    return fingerprints.fingerprint_documents(documents(spark, root))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of e-mail and IP addresses, cards, phone numbers and account numbers in every document."""
    return _with_spans(documents(spark, root), personal_data.personal_data("text"), personal_data.BASE_KINDS)


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted once per distinct text through a cache of this run."""
    return token_counts.count_tokens(documents(spark, root), tokenizer_path("word_bpe_49k.json"),
                                     new_work_path(spark, "token-counts"), by_word=True)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources to weights 5, 2, 1 takes of every document."""
    return mixing.mix_sources(documents(spark, root))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document and whether rules and shared lines leave it in."""
    return line_rules.document_rules(documents(spark, root))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of credentials, access keys and long hexadecimal strings in every document."""
    return _with_spans(documents(spark, root), secrets.secrets("text"), secrets.BASE_KINDS)


QUALITY_THRESHOLD = 0.3
#: Documents whose labels are kept for measuring the model.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the four fifths of the labels that aren't held out."""
    features = quality.feature_table(documents(spark, root))
    model = quality.train_quality_model(features, spark.read.parquet(f"{root}/labels.parquet"), ~F.expr(HELD_OUT))
    return quality.score_features(features, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(documents(spark, root), tokenizer_path("piece_bpe_32k.model"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, by a model that the pages with a marked article train."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return html_text.extract_text(pages, html_text.train_content_model(pages))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Component of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, root))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Number of word runs of every text, its longest one, and digests of all runs and of the text without repeats."""
    found = word_runs.find_word_runs(docs)
    # The longest run comes first; of equally long ones the earliest, then that of the smallest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "collapsed", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                        F.array_join(lines, "").alias("lines")).select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period").alias("period"), F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


TOXICITY_THRESHOLD = 0.3
#: Documents whose toxicity labels are kept for measuring the model.
TOXICITY_HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the three quarters of the labels that aren't held out."""
    docs = documents(spark, root)
    model = toxicity.train_toxicity_model(docs, spark.read.parquet(f"{root}/labels.parquet"), ~F.expr(TOXICITY_HELD_OUT))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.expr(TOXICITY_HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Token groups of every document between two tokenizers, and how common its linked token pairs are."""
    file_a, file_b = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    path = new_work_path(spark, "aligned-tokens")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (alignment.align_tokens(documents(spark, root), file_a, file_b)
     .withColumn("groups_sha256", digest).drop("groups")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    aligned = spark.read.parquet(path)
    found = alignment.count_links(aligned, alignment.pair_counts(aligned, len(alignment.PieceSide(file_b).tokens)))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
