"""Prepares a text corpus for training a language model.

Toxic documents, near-duplicates and documents with benchmark passages are
taken out, personal data is masked, and what is left is turned into token ids.
Each stage gets the documents that the stage before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, private_data, sentencepieces, simhash, toxicity
from quarry.llm.tables import corpus_table
from quarry.session import shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the toxicity labels rejects."""
    return toxicity.drop_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes differ in few bits."""
    return simhash.keep_one_per_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.drop_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return private_data.mask_private_data(docs, private_data.train(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, in place of a column of that name; ``text`` is what they decode to."""
    found = sentencepieces.encode_and_decode(docs, sentencepieces.read_model())
    kept = [F.col("found.decoded").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "token_ids"]
    return found.select(*kept, "found.token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("private_data", mask_private_data),
    ("token_ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents at ``sf_dir``.

    Every stage but the last is written to a new folder under the session's
    shared folder and read again, so a lost executor repeats one stage at most.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
