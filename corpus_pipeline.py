"""From raw documents to packed training sequences.

Each stage takes (spark, documents, tables_folder) and works on all rows that the one before it kept. ``run``
writes every stage's result as a Parquet table in the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.llm.bpe import tokenizer_file
from fleetpulse.llm.fertility import keep_good_documents
from fleetpulse.llm.language import keep_identified, train_language_model
from fleetpulse.llm.near_duplicates import drop_near_duplicates
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, read
from fleetpulse.llm.secret_scan import mask_secrets
from fleetpulse.storage import materialize


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts in no recognisable language, and name the language where it isn't known."""
    return keep_identified(docs, train_language_model(docs, tokenizer_file(PIECE_VOCABULARY)))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop very short, repetitive and garbled texts."""
    return keep_good_documents(docs, tokenizer_file(PIECE_VOCABULARY))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all texts with their places in training sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file(BYTE_VOCABULARY), with_ids=True)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last one's result."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
