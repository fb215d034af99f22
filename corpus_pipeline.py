"""Preprocess raw documents into packed training sequences.

The pipeline filters toxic documents, removes exact and near duplicates, redacts live secrets and
packs the result. Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory holding
the `documents` and `labels` tables. Every stage except the last preserves the schema of `docs`.
See each operator's docstring for how it handles nulls, empty texts and duplicate rows. All stages
accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wardstar.llm.corpus import read_table
from wardstar.llm.exact_dedup import drop_exact_duplicates
from wardstar.llm.packing import pack_documents
from wardstar.llm.queries import END_ID, WORD_TOKENIZER, toxicity_model
from wardstar.llm.secret_scan import redact_secrets
from wardstar.llm.simhash import drop_near_duplicates
from wardstar.llm.token_ids import tokenizer_file
from wardstar.llm.toxicity import drop_toxic
from wardstar.runtime.scratch import create_scratch_dir, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest ID in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest ID in each connected component.

    Documents are linked when their SimHashes (4-word shingles) are within Hamming distance 4.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear in only a few sources.

    Widely copied example credentials are left intact, and no documents are dropped.
    """
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a 2048-token sequence."""
    pieces_df = pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_ID)
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for stage_name, transform in STAGES:
        stage_dir = create_scratch_dir(spark, stage_name)
        docs = stage(transform(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
