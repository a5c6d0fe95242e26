"""Preparing a training corpus: from raw documents to packed sequences.

Each stage takes the documents its predecessor kept, written as Parquet in
between, and all but the last return rows in the columns of ``documents``.
Verdicts name documents by ``doc_id``: a row without one is never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.fertility import fertility_verdicts
from rivulet.llm.language import identify, learn_prototypes
from rivulet.llm.mixing import mixed_documents
from rivulet.llm.near_duplicates import near_duplicates
from rivulet.llm.packing import pack
from rivulet.session import staged
from rivulet.sources.tables import load


def without(docs: DataFrame, verdicts: DataFrame, rejected: str) -> DataFrame:
    """The rows of ``docs`` that no verdict matching ``rejected`` names."""
    name = "_".join(["gone", *docs.columns])  # unlike any column of docs
    gone = verdicts.filter(rejected).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(gone, F.col("doc_id") == F.col(name), "left_anti")


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents in no language: without a letter, or long and unlike every language that labels name.

    Without any label only documents without a letter go.
    """
    return without(docs, identify(docs, learn_prototypes(docs)), "not in_language")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove short, repetitive and noisy documents."""
    return without(docs, fertility_verdicts(docs), "not kept")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return without(docs, near_duplicates(docs), "not kept")


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources reach their target weights; some occur up to three times."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack(docs)


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
