"""Prepare a document table for training: from raw texts to packed token sequences.

Each stage takes what the one before it kept, as a stored table, and returns
the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.exact_dedup import drop_copies
from barwise.llm.language_id import identify_languages
from barwise.llm.packing import pack_documents
from barwise.llm.pii import redact_personal_data
from barwise.llm.simhash_dedup import drop_near_duplicates
from barwise.session import read_table, scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or have no letter, and set ``lang`` to the language found.

    Where no row has both a text and a language there is nothing to learn one
    from; ``lang`` then stays as it is.
    """
    found = identify_languages(docs, docs, docs.columns).where((F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.expr("if(lang_pred != 'und', lang_pred, lang)")).select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by what it is."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    return pack_documents(docs, ["doc_id"], os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
