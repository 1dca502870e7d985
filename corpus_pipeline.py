"""Prepare a corpus for training: from raw documents to token ids.

Documents without a recognisable language go, near-duplicates and repeated
passages are reduced to one copy, sources are mixed to their target weights, and
the texts are encoded.  Every stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.llm import bpe_tree, language, mixing, passages, simhash
from eddy.llm.tables import staged, table


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told."""
    return language.documents_in_a_language(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group (three-word shingles, three bits)."""
    return simhash.without_near_duplicates(docs, words=3, max_bits=3)


def passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages out of all documents but one."""
    return passages.without_repeats(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target weight asks."""
    return mixing.mixed(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text to token ids."""
    return bpe_tree.encode_documents(docs, bpe_tree.ranks_file())


STAGES = [
    ("language identification", language_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("repeated passage removal", passage_stage),
    ("source mixing", mixing_stage),
    ("token encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
