"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them changed; the
last returns the packed token ids, piece by piece, with places in sequences. Stages are
written as Parquet and read again, so a stopped run loses one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.llm.labelled import fold
from wattline.llm.line_dedup import drop_repeated_lines
from wattline.llm.mixing import mix
from wattline.llm.near_duplicates import drop_near_duplicates
from wattline.llm.packing import byte_vocabulary, pack_documents
from wattline.llm.quality import keep_good
from wattline.llm.staging import Staging
from wattline.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; one fold of three of the labels is left for tests."""
    return keep_good(docs, read_table(spark, sf_dir, "labels").where(fold(3) != 1))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with nothing left go."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces that fill sequences of 1024 tokens."""
    return pack_documents(docs, byte_vocabulary(), end=2)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    staging = Staging(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = staging.keep(stage(spark, docs, sf_dir), f"stage-{k}")
    return docs
