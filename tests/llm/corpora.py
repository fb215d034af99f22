"""Test documents and corpus helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "identity row score ids fingerprint lane _lane rank run live content toxic a.b".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    """Generate text from synthetic words, with ten words per sentence."""
    rng = random.Random(seed)
    vocab_words = (
        "".join("abcdefghij"[int(d)] + "o" for d in str(n)) for n in range(vocabulary)
    )
    sampled_words = rng.choices(list(vocab_words), k=num_words)
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(sampled_words))


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, "two\x0bwords"),
    (7, "Two\nWORDS"),
    (8, " Two WORDS"),
    (9, "É é é İ ß ΟΔΟΣ 日本語。𠮷😀 no break\x1fhere \x00 <|endoftext|> it's 2024!"),
    (10, "same " * 300),
    (11, "x" * 5000),
    (12, generate_text(0, 30_000)),
    (13, generate_text(1, 80)),
    (13, generate_text(1, 80)),
    (14, generate_text(2, 50)),
    (14, generate_text(3, 50)),
    (None, generate_text(1, 80)),
    (None, generate_text(4, 40)),
    (-(2**63), generate_text(5, 40)),
    (2**63 - 1, generate_text(5, 40)),
]


def _documents_table(
    rows: Sequence[Row], sources: Sequence[str | None] = ()
) -> pa.Table:
    texts = [text for _, text in rows]
    return pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(sources or [None] * len(rows), pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def documents(
    spark: SparkSession, rows: Sequence[Row], sources: Sequence[str | None] = ()
) -> DataFrame:
    return spark.createDataFrame(_documents_table(rows, sources)).coalesce(3)


def write_corpus(
    corpus_dir: Path, rows: Sequence[Row], labels: Sequence[tuple] = ()
) -> str:
    """Write the `documents` and `labels` tables as Parquet and return the directory path."""
    pq.write_table(_documents_table(rows), corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    label_records = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, schema), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def read_stored_rows(corpus_dir: Path) -> list[Row]:
    table = pq.read_table(corpus_dir / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sql_result(
    corpus_dir: Path | str, table: str, statement: str
) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def unpack_ids(ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(ids, "<u4").tolist())
