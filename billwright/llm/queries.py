"""The corpus jobs bound to a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

``documents`` holds ``doc_id, text, lang, source``; ``labels`` holds ``doc_id, quality, toxic``.
Every job covers all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright.llm import (
    divergence,
    exact_dedup,
    language,
    mixing,
    near_copies,
    packing,
    quality_rules,
    secret_spans,
    token_counts,
    token_files,
    toxicity,
)
from billwright.sources.scratch import new_folder
from billwright.sources.tables import read_table


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts, with cutoffs held to a limit on false rejections."""
    return quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "labels"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = near_copies.near_copy_components(read_table(spark, tables_dir, "documents"))
    return found.drop("set_id")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, without candidates that many owners share."""
    return secret_spans.secret_report(
        secret_spans.find_secrets(read_table(spark, tables_dir, "documents")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.words_taken(mixing.mix_sources(read_table(spark, tables_dir, "documents")))


def encoded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place and checksum, read back from newly written token files."""
    path = new_folder(spark)
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_files.document_digests(token_files.read_token_files(spark, path))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of each document."""
    return token_counts.section_token_counts(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic, with its nearest labelled examples."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"),
                                   read_table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the copy that stays."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language."""
    return language.identify_languages(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pieces, every one a sequence whose length is a power of two."""
    return packing.piece_digests(
        packing.pack_documents(read_table(spark, tables_dir, "documents")))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source of a language is from the others, and the terms that mark it."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))
