"""From raw documents to training input: quality, near duplicates, secrets, source mix, token ids.

Each stage takes the documents that the one before it wrote and returns a DataFrame; all but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import mixing, near_duplicates, pieces, quality, secrets
from cinesift.llm.queries import HELD_OUT, QUALITY_THRESHOLD, documents, tokenizer_path
from cinesift.session import new_work_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality model, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality.train_quality_model(quality.feature_table(docs), labels, ~F.expr(HELD_OUT))
    return quality.keep_quality(docs, model, QUALITY_THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs, near_duplicates.near_duplicates(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets inside texts by a mark; texts without any stay as they are."""
    kinds = dict(docs.dtypes)
    clean = docs.withColumn("text", secrets.redact_secrets("text"))
    return clean.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``, each written before the next one reads it."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
