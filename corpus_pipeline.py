"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
three filter stages return rows of ``docs`` unchanged, preserving all columns regardless of name or
content. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.encoding import resolve_tokenizer_path
from postlens.llm.exact_dedup import find_exact_duplicates
from postlens.llm.jaccard_join import JaccardJoin
from postlens.llm.language_id import train_language_filters, filter_by_language_score
from postlens.llm.packing import pack_documents
from postlens.llm.reports import BYTE_TOKENIZER, PACKING_END_ID, SEQUENCE_LENGTH
from postlens.llm.survivors import filter_retained_documents
from postlens.llm.tables import read_table
from postlens.sources.files import write_and_read_back
from postlens.sources.folders import new_run_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language, including null text and text without letters.

    Unlabelled rows can pass the filter. If no row is labelled, all texts with a letter are kept.
    """
    return filter_by_language_score(docs, train_language_filters(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text equals empty; null ids rank lowest."""
    return filter_retained_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, and all rows without words."""
    return filter_retained_documents(docs, JaccardJoin(docs).classes())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences; return one row per chunk with its token ids and position."""
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in shared cluster storage."""
    run_dir = new_run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read_back(
            stage(spark, docs, sf_dir), posixpath.join(run_dir, name)
        )
    return docs
