"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables. All but the last return documents again.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm import jaccard_join, language_id, packing, pii, quality
from formsight.runtime import freeze, read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def identified_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.keep_identified(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return jaccard_join.keep_one_per_group(docs)


def private_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms.

    The key is the setting ``spark.formsight.pseudonym.key``, or a new one for this run.
    """
    changed = pii.pseudonymize(docs, pii.session_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of at most 4096 tokens."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return packing.pack(packing.token_pieces(docs, vocabulary.read_text("utf-8")))


STAGES = [
    ("quality rules", good_documents),
    ("language", identified_documents),
    ("near duplicates", distinct_documents),
    ("personal data", private_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing the result of each."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = freeze(stage(spark, docs, tables_dir))
    return docs
