"""Shared document helpers for text sanitization, document keys and fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> Column:
    """Build a non-null key from the id and text hash to distinguish null or duplicate ids."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("identity")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string maps to `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `identity` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def select_distinct_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `identity` in `keys_df`."""
    deduplicated = wrap_documents(docs).dropDuplicates(["identity"])
    return deduplicated.join(
        keys_df.select("identity"), "identity", "left_semi"
    ).select("row.*")
