"""The operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import (exact_dedup, hilbert, language, merkle, near_dedup, packing, perplexity, personal_data,
                         perspectives, secrets, sentence_pieces, toxicity, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return hilbert.shard_report(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secrets.secret_report(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return near_dedup.near_duplicate_report(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return perplexity.quality_report(table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return sentence_pieces.piece_report(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    return perspectives.rotate_perspectives(table(spark, folder, "conversations"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language.language_report(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packing.packing_report(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return whitening.whitening_report(table(spark, folder, "embeddings"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return merkle.manifest_report(table(spark, folder, "documents"))
