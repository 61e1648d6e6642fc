"""Helpers for the documents table and its vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    zeroifnull,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """The table ``documents.parquet`` of ``folder``."""
    return spark.read.parquet(f"{source}/documents.parquet")


def resolve_vocabulary_path(filename: str, vocab_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``vocab_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(vocab_dir or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def text_bytes() -> Column:
    """Encode ``text`` as UTF-8, treating null as empty and replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).cast("binary")


def select_id_and_text_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`text_bytes` to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )


def get_corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    n_rows, n_bytes = docs.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    return n_rows, n_bytes


def count_top_languages(docs: DataFrame, limit: int) -> dict[str, int]:
    """Return row counts for the top ``limit`` values of ``lang``, breaking ties alphabetically."""
    counts_df = docs.select("lang").dropna().groupBy("lang").count()
    return dict(counts_df.orderBy(desc("count"), "lang").take(limit))


def count_partitions(total_size: int, max_partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // max_partition_size))
