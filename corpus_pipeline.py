"""Turns a raw document table into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes every stage's result to the shared folder and reads it back for the next
one, so a lost executor never sends the work back past the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripgrid.llm import exact_dedup, packing, quality, simhash_dedup, suffix_dedup
from tripgrid.session import run_folder
from tripgrid.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as poor or toxic; learns from the ``labels`` table."""
    return quality.drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove later copies of long passages from the texts."""
    return suffix_dedup.drop_later_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
