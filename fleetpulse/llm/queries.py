"""The training-data jobs over a folder of tables: each takes (spark, tables_folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.llm.bpe import tokenizer_file
from fleetpulse.llm.fertility import COUNTS, judge_documents
from fleetpulse.llm.filter_audit import audit_filters
from fleetpulse.llm.language import identify_languages, train_language_model
from fleetpulse.llm.licenses import scan_licenses, train_license_model
from fleetpulse.llm.near_duplicates import group_near_duplicates
from fleetpulse.llm.near_vectors import link_vectors
from fleetpulse.llm.nearest_vectors import nearest_vectors
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.personal_data import KINDS as PERSONAL, find_personal_data
from fleetpulse.llm.secret_scan import KINDS as SECRETS, find_secrets, of_kind, span_list
from fleetpulse.llm.token_files import token_index, write_token_files
from fleetpulse.llm.tree_bpe import encoding_digests
from fleetpulse.storage import run_dir

BYTE_VOCABULARY, WORD_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones; ``held_out`` marks the rest."""
    docs = read(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out), tokenizer_file(PIECE_VOCABULARY))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return pack_documents(read(spark, tables, "documents"), tokenizer_file(BYTE_VOCABULARY))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_documents(read(spark, tables, "documents"), tokenizer_file(PIECE_VOCABULARY))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "chars_per_piece", "byte_share", "piece_entropy")


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids to ORC files and report what the files hold."""
    path = run_dir(spark, "token-ids")
    write_token_files(read(spark, tables, "documents"), path, tokenizer_file(WORD_VOCABULARY))
    return token_index(spark, path)


def encoded_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return encoding_digests(read(spark, tables, "documents"), tokenizer_file(BYTE_VOCABULARY))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them are."""
    found = find_secrets(read(spark, tables, "documents").select("doc_id", "text"))
    known, all_ = F.filter("secrets", lambda s: s["kind"] != "entropy"), F.col("secrets")
    return found.select(
        "doc_id", *(F.size(of_kind(all_, k)).cast("bigint").alias(f"n_{k}") for k in SECRETS),
        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(all_).alias("spans"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: how much of each known form, and where all of it is."""
    found = find_personal_data(read(spark, tables, "documents"))
    known = F.col("known")
    return found.select(
        "doc_id", *(F.size(of_kind(known, k)).cast("bigint").alias(f"n_{k}") for k in PERSONAL),
        F.sha2(span_list(known), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("known", "learnt"))).alias("spans"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read(spark, tables, "documents")
    return scan_licenses(docs, train_license_model(docs))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """How many near neighbours every embedding has, and its group."""
    return link_vectors(read(spark, tables, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = read(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five quality filters removes within each source, for every order of the filters."""
    return audit_filters(read(spark, tables, "documents"), read(spark, tables, "labels"))
