"""Jobs of the text operators over a folder of tables: functions of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barwise.llm import (
    byte_bpe, exact_dedup, html_extract, language_id, line_dedup, packing, pii, secret_scan, simhash_dedup, token_alignment, topk_search,
)
from barwise.session import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return topk_search.nearest_vectors(read_table(spark, base_dir, "embeddings"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.find_copies(read_table(spark, base_dir, "documents")).drop("row")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials and other random strings in every document."""
    return secret_scan.secret_report(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    return packing.packing_plan(read_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extract.page_texts(read_table(spark, base_dir, "pages"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document."""
    return language_id.predict_languages(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def token_digests(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens and the bytes they decode to, as digests."""
    return byte_bpe.token_digest(read_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(read_table(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines every document loses because many others have them too."""
    return line_dedup.line_report(read_table(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece model line up in every document."""
    return token_alignment.alignment_report(read_table(spark, base_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers),
                                            _tokenizer("piece_bpe_32k.model", tokenizers))
