"""The corpus operators applied to a folder of tables, with their production parameters.

Each function takes (spark, tables_dir) and reads the whole ``documents`` table.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripgrid.llm import (
    byte_bpe,
    exact_dedup,
    line_dedup,
    multiset_hash,
    packing,
    quality,
    quality_rules,
    shard_table,
    simhash_dedup,
    suffix_dedup,
    token_files,
)
from tripgrid.session import run_folder
from tripgrid.sources.tables import read_table

SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without any 200-byte string that occurs twice in the corpus."""
    return suffix_dedup.removal_digests(suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), keep_first=False))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, and list each document as read back from them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return token_files.check_token_files(spark, path)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of each document."""
    return simhash_dedup.near_copies(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of each document, learnt from the labelled ones, and whether it is kept."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return byte_bpe.code_digests(byte_bpe.encode_documents(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent fingerprints, and the likeness of each document to an edited form and to the next one."""
    return multiset_hash.compare_with_neighbours(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole documents to their shards, and list the shard of each as read back from there."""
    path = run_folder(spark, "shards")
    shard_table.write_shards(read_table(spark, tables_dir, "documents"), "doc_id", SHARDS, path)
    return spark.read.parquet(path).select("doc_id", "shard")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2,048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without passages of three or more lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's words, symbols, lines and repeats, and whether the quality rules keep it."""
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).select(*counts, "base_failed", "kept", "failed")
