"""A training corpus from raw documents: keep the good ones, once each, mix the sources and pack them.

Each stage takes the documents that the one before left and returns those that
it keeps; the last returns the packed sequences' pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionspark.llm.exact_duplicates import drop_exact_duplicates
from regionspark.llm.mixture import mix_documents
from regionspark.llm.near_duplicates import drop_near_duplicates
from regionspark.llm.packing import pack_pieces
from regionspark.llm.quality import drop_poor_documents
from regionspark.store import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than not."""
    return drop_poor_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, with a ``row_id`` for the next stage, as doc_id can be null or repeated."""
    return drop_exact_duplicates(docs).withColumn("row_id", F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more on five-word shingles."""
    return drop_near_duplicates(spark, docs, "row_id").drop("row_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights; documents taken twice appear twice."""
    return mix_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 1024."""
    return pack_pieces(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("keep good documents", keep_good),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
