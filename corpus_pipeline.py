"""Prepares a document table for language-model training, stage by stage.

Every stage takes what the one before it kept: toxic documents go, lines shared by
many documents go, one document of each near-duplicate group stays, documents
holding benchmark items go, and the rest is written as vocabulary pieces. Stages
are written as tables in the shared folder, so a failed run loses one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.llm.decontamination import without_leaks
from walletscope.llm.lines import without_repeated_lines
from walletscope.llm.pieces import sampled_pieces
from walletscope.llm.simhash import keep_one_per_group
from walletscope.llm.storage import stored, table
from walletscope.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar accepts; it learns from the labels beside the documents."""
    return without_toxic(docs, table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least five of them share."""
    return without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as sampled vocabulary pieces."""
    return sampled_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
